"""Master-data history: products, stores, suppliers and warehouses as SCD type 2.

Each entity keeps one version per period during which its tracked columns
stayed the same. ``build_history`` replays every load of a staged table;
``HistoryStore`` persists each entity's history and the newest load it has
applied, so a scheduled run only applies new loads and a rerun is a no-op.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfwise.functions.columns import timestamp_literal
from shelfwise.operators.history import replay_loads

LOAD_TIME = "ingestion_timestamp"


@dataclass(frozen=True)
class MasterEntity:
    """A master-data entity: its name, natural key and tracked columns in output order."""

    name: str
    key: str
    tracked: tuple[str, ...]


PRODUCT = MasterEntity("product", "product_id", ("product_name", "category", "brand", "supplier_id", "unit_price"))
STORE = MasterEntity("store", "store_id", ("store_name", "region", "city", "state", "store_open_date"))
SUPPLIER = MasterEntity("supplier", "supplier_id", ("supplier_name", "country", "category"))
WAREHOUSE = MasterEntity("warehouse", "warehouse_id", ("city", "state"))

MASTER_ENTITIES = (PRODUCT, STORE, SUPPLIER, WAREHOUSE)


def build_history(staged: DataFrame, entity: MasterEntity) -> DataFrame:
    """Replay every load of ``staged`` in time order into a fresh history."""
    return replay_loads(staged, entity.key, entity.tracked, LOAD_TIME)


class HistoryStore:
    """Persisted histories under one root folder.

    Layout per entity: ``<root>/<entity>/versions/<run id>`` holds a complete
    history, and ``<root>/<entity>/applied`` is an append-only log of
    ``(version, applied_through, loads, written_at)``. A version counts once its log
    row exists, and the log row is appended only after the version is fully
    written, so a run that dies midway leaves the previous version current.
    Versions are never overwritten, so no job reads a folder another writes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log_path(self, entity: MasterEntity) -> str:
        return f"{self.root}/{entity.name}/applied"

    def latest(self, entity: MasterEntity) -> tuple[DataFrame | None, dt.datetime | None, int]:
        """The current stored history of ``entity``, the newest load it holds and its number of loads."""
        try:
            log = self.spark.read.parquet(self._log_path(entity))
        except AnalysisException:
            return None, None, 0
        row = log.orderBy(F.desc("applied_through"), F.desc("loads"), F.desc("written_at")).first()
        if row is None:
            return None, None, 0
        history = self.spark.read.parquet(f"{self.root}/{entity.name}/versions/{row['version']}")
        return history, row["applied_through"], row["loads"]

    def apply(
        self,
        staged: DataFrame,
        entity: MasterEntity,
        until: dt.datetime | None = None,
        written_at: dt.datetime | None = None,
    ) -> DataFrame:
        """Apply every load of ``staged`` that the stored history lacks (and not after ``until``).

        Loads are applied in ascending time order, each exactly once; with no
        new load nothing is written and the stored history is returned.
        ``staged`` holds all loads so far. If more of them are as old as the
        stored history than it has applied, one came late, and the history is
        replayed from the first load so that the late one takes its place.
        """
        history, applied, held = self.latest(entity)
        loads = staged.where(F.col(entity.key).isNotNull())
        if until is not None:
            loads = loads.where(F.col(LOAD_TIME) <= timestamp_literal(until))
        is_old = F.lit(False) if applied is None else F.col(LOAD_TIME) <= timestamp_literal(applied)
        newest, old, new = loads.agg(
            F.max(LOAD_TIME), F.count_distinct(F.when(is_old, F.col(LOAD_TIME))), F.count_distinct(F.when(~is_old, F.col(LOAD_TIME)))
        ).first()
        late = old > held and (until is None or until >= applied)
        if not new and not late:
            if history is None:
                return replay_loads(staged.limit(0), entity.key, entity.tracked, LOAD_TIME)
            return history
        if late:
            history, applied, held = None, None, old
        updated = replay_loads(
            staged, entity.key, entity.tracked, LOAD_TIME, history=history, after=applied, until=newest
        )
        version = uuid.uuid4().hex
        updated.write.parquet(f"{self.root}/{entity.name}/versions/{version}")
        log_row = self.spark.createDataFrame(
            [(version, newest, held + new, written_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            "version string, applied_through timestamp_ntz, loads long, written_at timestamp_ntz",
        )
        log_row.write.mode("append").parquet(self._log_path(entity))
        return self.spark.read.parquet(f"{self.root}/{entity.name}/versions/{version}")


def snapshot_versions(histories: dict[MasterEntity, DataFrame]) -> DataFrame:
    """All versions of several entities as ``entity, entity_id, valid_from, valid_to``."""
    parts = [
        h.select(
            F.lit(e.name).alias("entity"),
            F.col(e.key).alias("entity_id"),
            "valid_from",
            "valid_to",
        )
        for e, h in histories.items()
    ]
    return reduce(DataFrame.unionByName, parts)
