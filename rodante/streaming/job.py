"""File stream readers and the base class that handles each job's target, checkpoint and startup."""

import json
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from rodante.registry.fields import REGISTRATION_SCHEMA
from rodante.session import is_local_mode, session_settings
from rodante.settings import SHUFFLE_PARTITIONS_KEY
from rodante.sources.files import Location
from rodante.sources.ledger import Ledger, StreamBatch

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_start_lock = threading.Lock()


def watch_folder(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that finds files recursively, regardless of age. Files must be complete on arrival."""
    reader = spark.readStream.option("recursiveFileLookup", True).option(
        "maxFileAge", "36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def registration_stream(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream registrations from the Parquet files that land in `inbox`."""
    return (
        watch_folder(spark, files_per_batch).schema(REGISTRATION_SCHEMA).parquet(inbox)
    )


class StreamJob(ABC):
    """A streaming job that writes tables under `target`. A restart on the same target resumes exactly where it stopped."""

    # Set when state grows with the row count, so it is kept on disk rather than on the executor heap.
    has_large_state = False

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target
        self._checkpoint = Location(spark, f"{target}/_checkpoint")

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, e.g. "5 minutes". If unset, process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", self._checkpoint.path
        )
        # A query copies the session configuration when it starts.
        with _start_lock, session_settings(self.spark, self._state_settings()):
            return writer.trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams).awaitTermination()

    def for_each_batch(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, StreamBatch], object]
    ) -> DataStreamWriter:
        """Build a sink that identifies each micro-batch by query ID and batch ID.

        The query ID lasts as long as the checkpoint, so it has the same lifetime as the batch IDs.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(
                batch_df,
                StreamBatch(
                    json.loads((self._checkpoint / "metadata").read_bytes())["id"],
                    batch_id,
                ),
            )

        return stream.writeStream.foreachBatch(process_batch)

    def for_each_load(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, int], object]
    ) -> DataStreamWriter:
        """Build a sink that assigns each micro-batch a load ID from the target's ledger."""
        ledger = Ledger(self.spark, self.target)
        return self.for_each_batch(
            stream, lambda df, batch: write_batch(df, ledger.admit(df, batch).number)
        )

    def _state_settings(self) -> dict[str, str]:
        overrides = {}
        cores = self.spark.sparkContext.defaultParallelism
        if self.has_large_state and not self.spark.conf.get(
            STATE_STORE_PROVIDER_KEY, None
        ):
            overrides[STATE_STORE_PROVIDER_KEY] = ROCKSDB_PROVIDER
        # Every shuffle partition commits a state store in every micro-batch, even if it is nearly empty.
        if (
            is_local_mode(self.spark)
            and int(self.spark.conf.get(SHUFFLE_PARTITIONS_KEY)) > cores
        ):
            overrides[SHUFFLE_PARTITIONS_KEY] = str(cores)
        return overrides
