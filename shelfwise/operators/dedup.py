"""Keep the newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hashed_first(*keys: str) -> list[Column]:
    """Window keys that make the same groups as ``keys`` and sort faster, as a hash tells most of them apart."""
    return [F.xxhash64(*keys), *[F.col(k) for k in keys]] if keys else []


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str | Sequence[str],
    tie_break: Sequence[str] | None = None,
    nulls_first: bool = False,
) -> DataFrame:
    """One row per distinct key: the greatest ``order_by``, ties broken deterministically.

    Ties go to the row greatest in ``tie_break`` (by default every other column,
    left to right), NULL below any value; ``nulls_first=True`` ranks a NULL
    ordering value above every other instead. A NULL key is one group of its own.

    Plan: ``row_number() == 1`` over a window partitioned by the key. Spark
    inserts a partial ``WindowGroupLimit`` before the shuffle, so each map task
    already keeps only its best row per key and a hot key sends at most one row
    per map task across the network. Rows are sorted by a hash of the key first:
    ids often start alike, and telling those apart is what sorting spends most time on.
    """
    order_cols = [order_by] if isinstance(order_by, str) else list(order_by)
    if tie_break is None:
        taken = set(keys) | set(order_cols)
        tie_break = [c for c in df.columns if c not in taken]

    def direction(name: str) -> Column:
        c = F.col(name)
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()

    ordering = [direction(c) for c in order_cols] + [F.col(c).desc_nulls_last() for c in tie_break]
    window = Window.partitionBy(*hashed_first(*keys)).orderBy(*ordering)
    marker = "__row_in_key"
    return df.withColumn(marker, F.row_number().over(window)).where(F.col(marker) == 1).drop(marker)
