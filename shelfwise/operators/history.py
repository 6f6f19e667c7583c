"""Slowly changing dimension, type 2: versioned master data.

A history table holds the key, the tracked columns and ``valid_from`` /
``valid_to``; a NULL ``valid_to`` marks the open (current) version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import timestamp_literal
from shelfwise.operators.dedup import latest_per_key

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def _changed(tracked: Sequence[str], before: dict[str, Column], after: dict[str, Column]) -> Column:
    """True when any tracked column differs, NULL-safe."""
    diffs = [~before[c].eqNullSafe(after[c]) for c in tracked]
    return reduce(lambda a, b: a | b, diffs) if diffs else F.lit(False)


def replay_loads(
    staged: DataFrame,
    key: str,
    tracked: Sequence[str],
    load_col: str,
    history: DataFrame | None = None,
    after: dt.datetime | None = None,
    until: dt.datetime | None = None,
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Apply every load time of ``staged`` in ascending order to ``history``.

    At each load time T the current row of a key is its newest row loaded at
    or before T (ties broken by ``tie_break``, by default the remaining
    columns, descending, NULL lowest). A new key opens a version at T; a key
    whose tracked columns differ, NULL-safe, from its open version closes it
    at T and opens another; other keys are untouched. NULL keys are left out.

    Only loads in ``(after, until]`` are applied, so a caller that stores the
    newest applied load can resume without repeating one. The result is the
    whole history: earlier closed versions, the old open ones (closed if they
    changed) and the new versions.

    The replay is one pass, not a loop over load times: one winner per key and
    load, ``lag`` to detect a change and ``lead`` to close it, over windows
    partitioned by key. A key's window holds one row per load of that key, so
    its size is bounded by the number of loads however many rows share it.
    """
    columns = [key, *tracked]
    rows = staged.where(F.col(key).isNotNull())
    if after is not None:
        rows = rows.where(F.col(load_col) > timestamp_literal(after))
    if until is not None:
        rows = rows.where(F.col(load_col) <= timestamp_literal(until))
    if tie_break is None:
        tie_break = [c for c in staged.columns if c not in (key, load_col)]
    winners = latest_per_key(rows, [key, load_col], order_by=[], tie_break=tie_break)

    # The open versions join the new loads as each key's starting state.
    t = "__load"
    pending = winners.select(*columns, F.col(load_col).alias(t))
    if history is not None:
        open_versions = history.where(F.col(VALID_TO).isNull()).select(*columns, F.col(VALID_FROM).alias(t))
        pending = open_versions.unionByName(pending)

    by_key = Window.partitionBy(key).orderBy(t)
    before = {c: F.col(f"__before_{c}") for c in tracked}
    now = {c: F.col(c) for c in tracked}
    compared = pending.select(
        *pending.columns,
        F.lag(t).over(by_key).alias("__before_load"),
        *[F.lag(c).over(by_key).alias(f"__before_{c}") for c in tracked],
    )
    starts = compared.where(F.col("__before_load").isNull() | _changed(tracked, before, now))
    versions = starts.withColumn(VALID_TO, F.lead(t).over(by_key)).withColumnRenamed(t, VALID_FROM)
    versions = versions.select(*columns, VALID_FROM, VALID_TO)
    if history is None:
        return versions
    closed = history.where(F.col(VALID_TO).isNotNull()).select(*columns, VALID_FROM, VALID_TO)
    return closed.unionByName(versions)


def scd2_merge(
    history: DataFrame,
    current: DataFrame,
    key: str,
    tracked: Sequence[str],
    as_of: dt.datetime,
) -> DataFrame:
    """Merge one snapshot of current rows (one per key) into a history at ``as_of``.

    A key absent from the history opens a version at ``as_of``; an open
    version whose tracked columns differ, NULL-safe, is closed at ``as_of``
    and a new one opened; unchanged keys and keys missing from ``current``
    stay as they are; closed versions are kept. NULL keys are left out.

    Merging the same snapshot again changes nothing. A merge that would close
    a version at or before its own start, or that runs before the start of
    an open version, raises ``ValueError``: history never moves backwards.

    Plan: one full outer join of open versions to current rows on the key;
    each joined row yields its one or two output versions through ``explode``,
    so the join is computed once.
    """
    columns = [key, *tracked]
    as_of_lit = timestamp_literal(as_of)
    h = history.where(F.col(VALID_TO).isNull()).select(
        *columns, VALID_FROM, VALID_TO, F.lit(True).alias("__in_history")
    )
    c = current.where(F.col(key).isNotNull()).select(
        F.col(key), *[F.col(x).alias(f"__new_{x}") for x in tracked], F.lit(True).alias("__in_current")
    )
    joined = h.join(c, key, "full_outer")
    in_h = F.col("__in_history").isNotNull()
    in_c = F.col("__in_current").isNotNull()
    changed = in_h & in_c & _changed(tracked, {x: F.col(x) for x in tracked}, {x: F.col(f"__new_{x}") for x in tracked})

    refused = (in_h & (F.col(VALID_FROM) > as_of_lit)) | (changed & (F.col(VALID_FROM) >= as_of_lit))
    if joined.where(refused).limit(1).count() > 0:
        raise ValueError(f"merge at {as_of} would end a version at or before its start")

    kept = F.when(
        in_h,
        F.struct(
            *[F.col(x).alias(x) for x in tracked],
            F.col(VALID_FROM).alias(VALID_FROM),
            F.when(changed, as_of_lit).otherwise(F.col(VALID_TO)).alias(VALID_TO),
        ),
    )
    opened = F.when(
        in_c & (~in_h | changed),
        F.struct(
            *[F.col(f"__new_{x}").alias(x) for x in tracked],
            as_of_lit.alias(VALID_FROM),
            F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
        ),
    )
    exploded = joined.select(
        key, F.explode(F.filter(F.array(kept, opened), lambda v: v.isNotNull())).alias("__v")
    ).select(key, "__v.*")
    closed = history.where(F.col(VALID_TO).isNotNull()).select(*columns, VALID_FROM, VALID_TO)
    return closed.unionByName(exploded.select(*columns, VALID_FROM, VALID_TO))


def current_versions(history: DataFrame, key: str) -> DataFrame:
    """The open version of each key; if several are open, the latest start wins.

    Equal starts fall back to the remaining columns, descending, NULL lowest.
    """
    open_versions = history.where(F.col(VALID_TO).isNull())
    return latest_per_key(open_versions, [key], order_by=VALID_FROM)
