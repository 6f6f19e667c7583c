"""Exact search for the highest inner products, sped up by a pivot table.

The distances of every vector to a few dozen pivots are computed once. By the triangle
inequality they bound a query's distance to any candidate from below, and so
its inner product from above. Candidates are scored in the order of that bound until
none left can reach the k best found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Candidates and queries that meet in one task.
CANDIDATES, QUERIES = 16_384, 1024

#: Candidates scored at a time before the stop is tested again.
STEP = 512


def finite(vector: Column) -> Column:
    """Whether a vector exists and all its components are numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array, kind: type = np.float64) -> np.ndarray:
    """A list column whose rows have the same length as a matrix."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(lists), -1)


def search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, to_pivots: tuple[np.ndarray, np.ndarray], k: int) -> Iterator[tuple[int, int, int]]:
    """``(query, candidate, score)`` for the k best candidates of each query among ``rows``."""
    squares, own = (rows * rows).sum(axis=1), (queries * queries).sum(axis=1)
    for q, query in enumerate(queries):
        nearest = np.zeros(len(rows))
        for mine, theirs in zip(to_pivots[0][q], to_pivots[1].T):
            np.maximum(nearest, np.abs(mine - theirs), out=nearest)
        # Half a unit covers the rounding of the distances; scores are whole numbers.
        bound = (own[q] + squares - nearest * nearest) / 2 + 0.5
        bound[ids == query_ids[q]] = -np.inf
        order, start, best = np.argsort(-bound), 0, []
        while start < len(order) and np.isfinite(bound[order[start]]) and (len(best) < k or bound[order[start]] >= best[-1][0]):
            at = order[start : start + STEP]
            at = at[np.isfinite(bound[at])]
            scores = rows[at] @ query
            top = at[least] if len(least := np.lexsort((ids[at], -scores))[:k]) else at[:0]
            best = sorted([*best, *zip((rows[top] @ query).tolist(), ids[top].tolist())], key=lambda x: (-x[0], x[1]))[:k]
            start += STEP
        for score, found in best:
            yield int(query_ids[q]), found, int(score)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256, pivots: int = 24) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row.

    Components become ``floor(scale * x)``. Returns ``(query_id, rank, vec_id, score)``, ties to
    the smaller key; a row is no candidate for its own key. Vectors that are null or
    hold null or non-finite components take no part, and vectors of different lengths
    do not meet. Scores are exact while they stay below 2**53. Every query is compared with every row, in
    blocks; a block pair sends only its k best on.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(finite(F.col(vector))).select(F.col(key).cast("long").alias("id"), whole.alias("v"), F.size(vector).alias("d"), is_query.alias("q"))
    # Any vectors will do as pivots: they steer how soon the search stops, not what it finds.
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(pivots).select("v", "d").collect()
    table: dict[int, np.ndarray] = {}
    for r in chosen:
        table[r["d"]] = np.vstack([*([table[r["d"]]] if r["d"] in table else []), np.array(r["v"], float)[None]])
    shared = spark.sparkContext.broadcast(table)

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for v in batch["v"]:
                v = v.values.to_numpy()
                out.append(np.sqrt(((shared.value[len(v)] - v) ** 2).sum(axis=1)) if len(v) in shared.value else np.zeros(0))
            yield batch.append_column("p", pa.array(out, pa.list_(pa.float64())))

    tabled = rows.mapInArrow(distances, "id long, v array<double>, d int, q boolean, p array<double>")
    n, asked = rows.agg(F.count("*"), F.count_if("q")).first()
    across, down = max(1, -(-n // CANDIDATES)), max(1, -(-asked // QUERIES))
    part = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    everywhere = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    candidates = tabled.withColumn("q", F.lit(False)).withColumn("x", part(across)).withColumn("y", everywhere(down))
    queries = tabled.where("q").withColumn("y", part(down)).withColumn("x", everywhere(across))

    def meet(_: tuple, table: pa.Table) -> pa.Table:
        asks = table["q"].to_numpy()
        side = [table.filter(pa.array(a)) for a in (asks, ~asks)]
        found: list[tuple[int, int, int]] = []
        if len(side[0]) and len(side[1]):
            (q, q_ids, q_p), (c, c_ids, c_p) = ((matrix(s["v"]), s["id"].to_numpy(), matrix(s["p"])) for s in side)
            found = list(search(q, q_ids, c, c_ids, (q_p, c_p), k))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.array(found, np.int64).reshape(-1, 3).T)))

    best = queries.unionByName(candidates).groupBy("x", "y", "d").applyInArrow(meet, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
