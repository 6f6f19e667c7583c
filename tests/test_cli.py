"""The command line lists the jobs and writes a job's result as Parquet."""

from __future__ import annotations

from shelfwise.__main__ import main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"fct_supplier_performance", "star_schema_build", "dedup_sales"} <= set(names)


def test_job_writes_parquet(spark, small, scratch):
    out = f"{scratch}/carriers"
    assert main(["carrier_reliability", "--raw", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
