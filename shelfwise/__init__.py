"""shelfwise: retail supply-chain analytics on Apache Spark.

The package lands raw operational data (sales, inventory, shipments and master
data), cleans and deduplicates it, keeps the change history of products,
stores, suppliers and warehouses, joins each fact to the master data valid at
its time, and publishes a star schema with data-quality and freshness checks.

Layout:

- ``functions``: scalar ``Column`` builders (trimming, strict numeric casts,
  date parsing, surrogate keys).
- ``operators``: generic DataFrame operators that know nothing about supply
  chains (latest row per key, SCD type 2 history, point-in-time joins,
  data-quality checks, column normalisation).
- ``sources``: readers and writers at the edges (CSV, JSON, sheet exports,
  JDBC, Parquet landing and raw loads, incremental ingestion).
- ``plans``: the supply-chain models built from those pieces (staging,
  deduplication, history, dimensions, enrichment, facts, reports, quality,
  publishing).
- ``streaming``: Structured Streaming versions of the feeds.
- ``jobs``: one entry point per published result, reading the raw tables from
  a folder.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
