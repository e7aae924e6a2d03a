"""Streaming aggregations of incoming registrations. State grows with the time range, not the row count."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from rodante.functions.dates import MICROS_PER_MINUTE, periods_since_epoch, utc_day
from rodante.functions.text import all_non_empty
from rodante.quality.load_losses import is_rejected
from rodante.registry.readings import day_first, parse_fields
from rodante.sources.loaded_table import LoadedTable
from rodante.streaming.job import StreamJob

LATE_AFTER_DAYS = 7
ALERT_PERCENT = 10
SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE


class _StoredSummary(StreamJob):
    table_name: str

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.table = LoadedTable(spark, f"{target}/{self.table_name}")

    def read(self) -> DataFrame:
        return self.table.read()


class _RunningAggregate(_StoredSummary):
    """A streaming aggregation in complete output mode that overwrites its table after each micro-batch."""

    @abstractmethod
    def aggregate(self, registrations: DataFrame) -> DataFrame:
        """Aggregate a streaming or batch DataFrame of registrations."""

    def writer(self, registrations: DataFrame) -> DataStreamWriter:
        return self.for_each_load(
            self.aggregate(registrations), self._store
        ).outputMode("complete")

    def _store(self, summary: DataFrame, load_id: int) -> None:
        if self.table.needs(load_id):
            self.table.replace(summary, load_id)
        else:
            # Spark commits the state of a replayed batch only if its rows are consumed.
            summary.write.save(format="noop", mode="overwrite")


class DailyProvinceTotals(_RunningAggregate):
    """Totals registrations and appraisals by date (parsed day-first) and province. Late rows update their own date."""

    table_name = "DAILY_PROVINCE_TOTALS"

    def aggregate(self, registrations: DataFrame) -> DataFrame:
        is_late = datediff(utc_day(col("received_at")), "fecha") > LATE_AFTER_DAYS
        return (
            parse_fields(
                registrations,
                "received_at",
                "provincia_nombre",
                "avaluo",
                fecha=day_first("fecha_proceso"),
            )
            .where(col("fecha").isNotNull())
            .groupBy("fecha", "provincia_nombre")
            .agg(
                count("*").alias("row_count"),
                F.sum("avaluo").alias("avaluo_sum"),
                count_if(is_late).alias("late_count"),
            )
        )


class RejectMonitor(_RunningAggregate):
    """Counts the rows that the fact load would reject, over 24-hour windows that slide every six hours."""

    table_name = "REJECT_MONITOR"

    def aggregate(self, registrations: DataFrame) -> DataFrame:
        is_alert = 100 * col("reject_count") > ALERT_PERCENT * col("row_count")
        return (
            parse_fields(registrations, "received_at", is_reject=is_rejected())
            .groupBy(window("received_at", "24 hours", "6 hours"))
            .agg(
                count("*").alias("row_count"),
                count_if("is_reject").alias("reject_count"),
            )
            .select(
                col("window.start").alias("period_start"), "row_count", "reject_count"
            )
            .withColumn("is_alert", is_alert)
        )


def _session_aggregates() -> list:
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("row_count").alias("row_count"),
    ]


def aggregate_time_buckets(registrations: DataFrame) -> DataFrame:
    """Aggregate rows by canton and time bucket. A bucket is as long as the session gap, so it never spans two sessions."""
    received_at = col("received_at")
    return (
        parse_fields(
            registrations,
            "canton",
            first_at=received_at,
            last_at=received_at,
            row_count=lit(1),
        )
        .where(all_non_empty("canton"))
        .groupBy(
            "canton",
            periods_since_epoch(col("first_at"), SESSION_GAP_MICROS).alias("stretch"),
        )
        .agg(*_session_aggregates())
        .drop("stretch")
    )


def merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each canton's activity intervals that overlap or are at most the session gap apart."""
    canton_window = Window.partitionBy("canton").orderBy(unix_micros("first_at"))
    previous_end = F.max("last_at").over(
        canton_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        unix_micros("first_at") - unix_micros(previous_end) > SESSION_GAP_MICROS
    )
    return (
        intervals.withColumn("starts_at", when(is_new_session, col("first_at")))
        .withColumn("session", F.max("starts_at").over(canton_window))
        .groupBy("canton", "session")
        .agg(*_session_aggregates())
        .drop("session")
    )


class CantonSessions(_StoredSummary):
    """Sessionizes registrations by canton. A late row may merge two stored sessions into one.

    Rows are pre-aggregated into 30-minute buckets before the shuffle, so even the busiest canton
    sends at most 48 rows per day to the task that merges its sessions.
    """

    table_name = "CANTON_SESSIONS"

    def writer(self, registrations: DataFrame) -> DataStreamWriter:
        return self.for_each_load(
            registrations.select("canton", "received_at"), self._merge
        )

    def _merge(self, registrations: DataFrame, load_id: int) -> None:
        intervals = aggregate_time_buckets(registrations)
        if self.table.exists():
            intervals = intervals.unionByName(self.table.read())
        self.table.replace(merge_sessions(intervals), load_id)
