"""Point-in-time (as-of) join of facts to versioned master data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import timestamp_literal
from shelfwise.operators.history import VALID_FROM, VALID_TO
from shelfwise.operators.sizing import fits_broadcast

# An open version's end, for the closed-bounds comparison.
OPEN_END = dt.datetime(9999, 12, 31)


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    fact_key: str,
    at: str,
    attributes: Mapping[str, str],
    history_key: str | None = None,
    bounds: str = "half_open",
    valid_from_as: str | None = None,
    broadcast: bool | None = None,
    broadcast_limit_bytes: int | None = None,
    salt_buckets: int | None = None,
) -> DataFrame:
    """Attach to each fact the version of its key valid at the fact's time ``at``.

    ``attributes`` maps output names to history columns. A version matches when
    ``valid_from <= t < valid_to``, an open end having no bound; a date
    compares as its midnight. ``bounds="closed"`` uses ``valid_from <= t <=
    valid_to`` instead, so a fact exactly on a change matches both versions.
    Facts without a match keep NULL attributes; with half-open bounds no fact
    is dropped or repeated, because versions of a key never overlap.

    Plan: an equi-join on the key with the interval as a residual condition,
    never a nested loop. The history side is broadcast when a measurement
    proves it small (``broadcast=None``), so the facts are not shuffled and
    several lookups chain inside one stage; otherwise the join shuffles and
    adaptive execution splits a hot key's partition on the fact side. With
    ``salt_buckets`` facts and versions are merged in time order instead (see
    :func:`carry_forward_join`), which suits histories with many versions per
    key: the join compares a fact with every version of its key.
    """
    history_key = history_key or fact_key
    h = history.select(
        F.col(history_key).alias("__pit_key"),
        F.col(VALID_FROM).alias("__pit_from"),
        F.col(VALID_TO).alias("__pit_to"),
        *[F.col(src).alias(out) for out, src in attributes.items()],
    )
    if broadcast is None:
        broadcast = fits_broadcast(h, broadcast_limit_bytes)
    keys = F.col(fact_key) == F.col("__pit_key")
    if broadcast:
        h = F.broadcast(h)
    elif salt_buckets and bounds == "half_open":
        return carry_forward_join(facts, h, fact_key, at, list(attributes), salt_buckets, valid_from_as)
    elif salt_buckets and salt_buckets > 1:
        facts = facts.withColumn("__pit_fact_salt", F.pmod(F.xxhash64(*facts.columns), F.lit(salt_buckets)))
        h = h.withColumn("__pit_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))))
        keys = keys & (F.col("__pit_fact_salt") == F.col("__pit_salt"))
    t = F.col(at).cast("timestamp_ntz")
    if bounds == "half_open":
        in_range = (F.col("__pit_from") <= t) & (F.col("__pit_to").isNull() | (t < F.col("__pit_to")))
    elif bounds == "closed":
        end = F.coalesce(F.col("__pit_to"), timestamp_literal(OPEN_END))
        in_range = (F.col("__pit_from") <= t) & (t <= end)
    else:
        raise ValueError(f"bounds must be 'half_open' or 'closed', not {bounds!r}")
    joined = facts.join(h, keys & in_range, "left").drop("__pit_fact_salt", "__pit_salt")
    if valid_from_as:
        joined = joined.withColumnRenamed("__pit_from", valid_from_as)
    return joined.drop("__pit_key", "__pit_from", "__pit_to")


def carry_forward_join(
    facts: DataFrame, versions: DataFrame, fact_key: str, at: str, attributes: list[str], salt_buckets: int, valid_from_as: str | None
) -> DataFrame:
    """Attach the version valid at each fact's time by walking both in time order.

    Facts and versions of a key are sorted together once, and a running
    window carries the newest version so far to the facts after it, however
    many versions there are. Every key is spread over ``salt_buckets`` tasks: a
    fact's salt is a hash of its own columns (the same on every
    recomputation), and each version is repeated once per salt. Facts without
    a key are spread alike and meet no version.
    """
    salts = F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))
    version = F.struct("__pit_from", "__pit_to", *attributes)
    rows = facts.select(
        F.struct(*[F.col(f"`{c}`") for c in facts.columns]).alias("__pit_fact"),
        F.col(fact_key).alias("__pit_key"),
        F.col(at).cast("timestamp_ntz").alias("__pit_time"),
        F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in facts.columns]), F.lit(salt_buckets)).alias("__pit_salt"),
    )
    history = versions.where(F.col("__pit_key").isNotNull()).select(
        "__pit_key", F.col("__pit_from").alias("__pit_time"), version.alias("__pit_version"), F.explode(salts).alias("__pit_salt")
    )
    merged = rows.unionByName(history, allowMissingColumns=True)
    # At one time a version comes before the facts, and one that ended at once before the one that stayed.
    in_order = Window.partitionBy("__pit_key", "__pit_salt").orderBy(
        "__pit_time", F.col("__pit_fact").isNotNull(), F.col("__pit_version.__pit_to").asc_nulls_last()
    )
    newest = F.last("__pit_version", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    carried = merged.withColumn("__pit_newest", newest).where(F.col("__pit_fact").isNotNull())
    end = F.col("__pit_newest.__pit_to")
    valid = F.when(end.isNull() | (F.col("__pit_time") < end), F.col("__pit_newest"))
    extra = {valid_from_as: "__pit_from"} if valid_from_as else {}
    taken = {**{name: name for name in attributes}, **extra}
    return carried.withColumn("__pit_valid", valid).select(
        "__pit_fact.*", *[F.col(f"__pit_valid.`{source}`").alias(name) for name, source in taken.items()]
    )
