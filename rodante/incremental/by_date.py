"""Date-partitioned registrations, where each delivery overwrites only the affected partitions."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from rodante.errors import NothingStoredError
from rodante.operators.lookup import bloom_filter_lookup
from rodante.operators.packing import Packing
from rodante.operators.rows import union_all
from rodante.operators.sizing import materialize
from rodante.registry.fields import REGISTRATION_SCHEMA
from rodante.registry.readings import reading
from rodante.session import map_concurrently
from rodante.sources.files import Location
from rodante.sources.journal import Journal
from rodante.sources.lease import exclusive_lease
from rodante.sources.ledger import Ledger, LoadOrigin
from rodante.sources.tables import replace_table

log = logging.getLogger(__name__)

_SCHEMA = f"{REGISTRATION_SCHEMA}, delivery int, record_code string, fecha date"
_PLAN_SCHEMA = (
    "fecha date, rows_before bigint, rows_deleted bigint, rows_inserted bigint"
)
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _with_load_columns(df: DataFrame, delivery_id: int) -> DataFrame:
    return df.select(
        "*",
        lit(delivery_id).alias("delivery"),
        reading("record_code"),
        reading("fecha"),
    )


def _date_partition_filter(dates: Sequence[date | None]) -> Column:
    """Build a literal predicate on `fecha` to enable partition pruning."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates if day)
    predicate = expr(f"fecha IN ({date_literals})") if date_literals else lit(False)
    return predicate | col("fecha").isNull() if None in dates else predicate


class RegistrationsByDate:
    """The table under `target/rows`, partitioned by `fecha`; null dates share the default partition.

    A delivery is applied in two steps. First, the new contents of all affected partitions are staged
    and recorded in the journal; then those partitions are overwritten. A run interrupted during the
    second step is recovered from the staged data, so no rows are lost or duplicated.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._spark, self._target = spark, target
        self._rows = f"{target}/rows"
        self._pending = f"{target}/pending"
        self._journal = Journal(spark, target)
        self._ledger = Ledger(spark, target)

    def read(self) -> DataFrame:
        return self._spark.read.schema(_SCHEMA).parquet(self._rows)

    def load(self, df: DataFrame, origin: LoadOrigin = None) -> None:
        """Create or overwrite the table. Repeating the last full load is a no-op that preserves later corrections."""
        with exclusive_lease(self._spark, self._target):
            delivery_id = self._ledger.admit(df, origin).delivery
            if self._journal.state().get("applied", [])[:1] == [delivery_id]:
                log.info(
                    "%s was loaded from delivery %d already; skipping it",
                    self._target,
                    delivery_id,
                )
                return
            Location(self._spark, self._rows).require_replaceable()
            self._journal.record({})
            self._write_folders(_with_load_columns(df, delivery_id), "static")
            self._journal.record({"applied": [delivery_id], "pending": None})

    def apply(self, df: DataFrame, origin: LoadOrigin = None) -> int:
        """Upsert by record code: delete matching rows, then insert all incoming rows. Return the delivery id."""
        with exclusive_lease(self._spark, self._target):
            self._finish_pending()
            state = self._journal.state()
            if not state:
                raise NothingStoredError(f"nothing has been loaded into {self._target}")
            delivery_id = self._ledger.admit(df, origin).delivery
            if delivery_id in state["applied"]:
                log.info(
                    "delivery %d is already in %s; skipping it",
                    delivery_id,
                    self._target,
                )
            else:
                self._prepare(_with_load_columns(df, delivery_id), delivery_id)
                self._journal.record({**state, "pending": delivery_id})
                self._finish_pending()
        return delivery_id

    def report(self, delivery_id: int) -> DataFrame:
        """Return a delivery's prior, deleted and inserted row counts per date, along with the current count."""
        current_counts_df = (
            self.read().groupBy("fecha").agg(count("*").alias("rows_after"))
        )
        counts_df = union_all([self._plan(delivery_id), current_counts_df]).fillna(0)
        return counts_df.groupBy("fecha").agg(
            *[F.sum(name).alias(name) for name in counts_df.columns[1:]]
        )

    def _plan_folder(self, delivery_id: int) -> str:
        return f"{self._target}/reloads/{delivery_id}"

    def _plan(self, delivery_id: int) -> DataFrame:
        """Read the reload plan. It is safe to collect: one row per date partition, which Spark lists anyway."""
        return self._spark.read.schema(_PLAN_SCHEMA).parquet(
            self._plan_folder(delivery_id)
        )

    def _prepare(self, incoming_df: DataFrame, delivery_id: int) -> None:
        incoming_df = materialize(incoming_df).frame
        existing_df = self.read()
        record_codes = materialize(
            incoming_df.select("record_code").dropna().distinct()
        )
        deleted_df = bloom_filter_lookup(
            existing_df.select("fecha", "record_code"),
            record_codes,
            ["record_code"],
            "left_semi",
        )
        dfs_by_metric = {
            "rows_before": existing_df,
            "rows_deleted": deleted_df,
            "rows_inserted": incoming_df,
        }
        flagged_df = union_all(
            df.select("fecha", lit(True).alias(name))
            for name, df in dfs_by_metric.items()
        )
        plan_df = flagged_df.groupBy("fecha").agg(
            *[count(name).alias(name) for name in dfs_by_metric]
        )
        plan_df = replace_table(plan_df, self._plan_folder(delivery_id)).frame
        affected_dates = [
            row.fecha
            for row in plan_df.where(
                col("rows_deleted") + col("rows_inserted") > 0
            ).collect()
        ]
        retained_df = bloom_filter_lookup(
            existing_df.where(_date_partition_filter(affected_dates)),
            record_codes,
            ["record_code"],
            "left_anti",
        )
        replace_table(retained_df.unionByName(incoming_df), self._pending)

    def _finish_pending(self) -> None:
        state = self._journal.state()
        delivery_id = state.get("pending")
        if delivery_id is None:
            return
        staged_df = self._spark.read.schema(_SCHEMA).parquet(self._pending)
        self._write_folders(staged_df, "dynamic")
        # Dynamic partition overwrite skips partitions with no remaining rows, so clear them explicitly.
        is_empty = col("rows_before") - col("rows_deleted") + col("rows_inserted") == 0
        empty_df = staged_df.drop("fecha").where(lit(False))
        empty_partitions = [
            row.fecha or _NULL_DATE_PARTITION
            for row in self._plan(delivery_id).where(is_empty).collect()
        ]
        map_concurrently(
            self._spark,
            lambda day: replace_table(empty_df, f"{self._rows}/fecha={day}"),
            empty_partitions,
        )
        self._journal.record(
            {"applied": [*state["applied"], delivery_id], "pending": None}
        )

    def _write_folders(self, df: DataFrame, overwrite_mode: str) -> None:
        # Rebalancing coalesces a small partition into one file and splits a skewed one across tasks.
        packing = Packing.of(df)
        rebalanced_df = packing.unpack(packing.pack(df).hint("rebalance", "fecha"))
        writer = rebalanced_df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(
            self._rows, mode="overwrite", partitionBy="fecha", compression="zstd"
        )
