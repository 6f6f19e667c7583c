"""Measured size checks that guard every broadcast.

A side is broadcast only when a measurement proves it small. The measurement
is one aggregate over that side (sum of the UTF-8 length of text columns and
the fixed width of the others), which is cheap for the master-data tables it
is meant for and exact rather than a statistics guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Broadcast sides up to this many measured bytes; beyond it the join shuffles
# and adaptive execution splits skewed partitions. A session can change it
# with the setting named by BROADCAST_LIMIT_CONF.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
BROADCAST_LIMIT_CONF = "spark.shelfwise.broadcastLimitBytes"


def broadcast_limit(spark) -> int:
    """The session's broadcast limit in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_BYTES)))


def row_bytes(df: DataFrame):
    """A column with the payload bytes of each row: text lengths plus fixed widths."""
    total = F.lit(0).cast("long")
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            total = total + F.coalesce(F.octet_length(c), F.lit(0)).cast("long") + F.lit(8)
        else:
            total = total + F.lit(16 if isinstance(field.dataType, T.DecimalType) else 8)
    return total


def byte_totals(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Measured payload bytes of several frames, computed in one Spark job."""
    parts = [
        df.agg(F.coalesce(F.sum(row_bytes(df)), F.lit(0)).alias("bytes")).select(F.lit(name).alias("name"), "bytes")
        for name, df in frames.items()
    ]
    if not parts:
        return {}
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["name"]: int(r["bytes"]) for r in union.collect()}


def measured_bytes(df: DataFrame) -> int:
    """Payload bytes of ``df``: text lengths plus fixed widths, summed over rows."""
    return byte_totals({"df": df})["df"]


def fits_broadcast(df: DataFrame, limit_bytes: int | None = None) -> bool:
    """True when the measured payload of ``df`` is at most ``limit_bytes`` (default: the session's limit)."""
    limit = broadcast_limit(df.sparkSession) if limit_bytes is None else limit_bytes
    return measured_bytes(df) <= limit
