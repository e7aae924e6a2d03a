"""Streaming jobs that load warehouse tables. Each micro-batch has a load ID, so replays are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from rodante.incremental.current_records import CurrentRecords
from rodante.incremental.growing_star import IncrementalStar
from rodante.ingest.exports import (
    LOAD_LOG_SCHEMA,
    LOAD_LOG_TABLE,
    QUARANTINE_TABLE,
    RAW_TABLE,
    Delivery,
)
from rodante.operators.dimension import POSITION
from rodante.operators.sizing import create_local_dataframe
from rodante.plans.star import FACT, KEYS, with_dimension_attributes
from rodante.registry.fields import TECHNOLOGY_FIELDS, VEHICLE_FIELDS
from rodante.registry.readings import reading
from rodante.session import run_concurrently
from rodante.sources.files import position_in_file
from rodante.sources.loaded_table import LoadedTable
from rodante.streaming.job import StreamJob, watch_folder


def line_stream(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the text files that land in `inbox`. Files are identified by their full path."""
    return (
        watch_folder(spark, files_per_batch)
        .text(inbox)
        .select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line_text"),
        )
    )


class CsvIngest(StreamJob):
    """Loads the files of a `line_stream` into a raw table, a quarantine table and a load log."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.records = LoadedTable(spark, f"{target}/{RAW_TABLE}")
        self.bad_lines = LoadedTable(spark, f"{target}/{QUARANTINE_TABLE}")
        self._log = LoadedTable(spark, f"{target}/{LOAD_LOG_TABLE}")

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return self.for_each_load(lines, self._load)

    def _load(self, lines: DataFrame, load_id: int) -> None:
        delivery = Delivery.of(
            lines.withColumn("line_id", position_in_file(col("split_start")))
        )
        run_concurrently(
            lines.sparkSession,
            lambda: self.records.append(delivery.records(), load_id),
            lambda: self.bad_lines.append(delivery.bad_lines(), load_id),
        )
        self._log.append(delivery.load_log(self.records.last_part()), load_id)

    def read(self) -> DataFrame:
        """Read the load log, which has one row per file received."""
        return (
            self._log.read()
            if self._log.exists()
            else create_local_dataframe(self.spark, [], LOAD_LOG_SCHEMA)
        )


class StarLoad(StreamJob):
    """Loads a conformed star schema: new dimension members first, then their facts. All state is in the tables."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.star = IncrementalStar(spark, target)

    def writer(self, registrations: DataFrame) -> DataStreamWriter:
        return self.for_each_batch(registrations, self.star.add)

    def read(self) -> DataFrame:
        """Read the fact table with the natural keys of its dimensions."""
        tables = self.star.tables()
        attributes = [*VEHICLE_FIELDS, *TECHNOLOGY_FIELDS, "canton", "fecha"]
        return with_dimension_attributes(tables[FACT].frame, tables, attributes).select(
            POSITION, *KEYS, *attributes, "avaluo"
        )


class CorrectionFeed(StreamJob):
    """Upserts a stream of corrections into the current records. Stale corrections never overwrite newer data."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.records = CurrentRecords(spark, target)

    def seed(self, registrations: DataFrame) -> None:
        """Seed an empty table with a batch of registrations. The stream counts as the next delivery."""
        self.records.merge(registrations)

    def writer(self, corrections: DataFrame) -> DataStreamWriter:
        return self.for_each_batch(corrections, self.records.merge)

    def read(self) -> DataFrame:
        """Read the current version of each record, with its canton, owner type and appraisal."""
        value_cols = map(reading, ["canton", "tipo_persona", "avaluo"])
        return self.records.read().select(
            "record_code", "delivery", POSITION, "received_at", *value_cols
        )
