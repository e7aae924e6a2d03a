"""Track the deliveries and micro-batches submitted to a target, and their load numbers."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from rodante.errors import LoadConflictError
from rodante.operators.sizing import create_local_dataframe
from rodante.sources.journal import Journal, State


class DeliveredFiles(NamedTuple):
    """A delivery's table `name` and file `listing` digest, used to detect a repeat without reading its data."""

    name: str
    listing: str


class StreamBatch(NamedTuple):
    stream_id: str
    batch_id: int


class Load(NamedTuple):
    """A change to a target. `number` is its idempotency key, and all batches of a stream share one `delivery`."""

    number: int
    delivery: int
    row_count: int | None = None


# The source of a load. An int is an explicit delivery number; None identifies the delivery by its content.
LoadOrigin = DeliveredFiles | StreamBatch | int | None


def _content(df: DataFrame) -> tuple[int, str]:
    """Return the row count and a content fingerprint that is independent of row order and file layout."""
    columns = sorted(df.columns)
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(38,0)")
    row_count, checksum = df.agg(count("*"), F.sum(row_hash)).first()
    return row_count, f"{row_count} rows with digest {checksum or 0}"


class Ledger:
    """Assigns each new load a number and reuses it when the load is repeated. The caller must hold the lease."""

    def __init__(self, spark: SparkSession, target: str):
        self._spark = spark
        self._journal = Journal(spark, f"{target}/_ledger")

    def admit(self, df: DataFrame, origin: LoadOrigin = None) -> Load:
        """Register a load, or return the existing one if it is already registered.

        Raises `LoadConflictError` if an explicit delivery number was already used for different rows.
        """
        if isinstance(origin, StreamBatch):
            return self._admit_batch(origin)
        name, listing_digest = (
            origin if isinstance(origin, DeliveredFiles) else ("delivery", None)
        )
        entries = self._entries()
        for entry in entries.values():
            if listing_digest and entry.get("listing") == listing_digest:
                return Load(*entry["load"])

        row_count, fingerprint = _content(df)
        delivery_number = origin if isinstance(origin, int) else None
        entry_key = (
            f"{name} of {fingerprint}"
            if delivery_number is None
            else f"{name} {delivery_number} of {fingerprint}"
        )
        if entry_key in entries:
            return Load(*entries[entry_key]["load"])
        if delivery_number in [load.delivery for load in self._loads()]:
            raise LoadConflictError(
                f"delivery {delivery_number} was loaded before with other rows"
            )
        return self._enter(
            entry_key, "delivery", delivery_number, row_count, listing=listing_digest
        )

    def _admit_batch(self, batch: StreamBatch) -> Load:
        """Register a micro-batch. A stream only replays its latest batch, so earlier ones are not tracked."""
        entry_key = f"stream {batch.stream_id}"
        last_entry = self._entries().get(entry_key)
        if last_entry and batch.batch_id < last_entry["batch"]:
            raise LoadConflictError(
                f"{entry_key} went back from batch {last_entry['batch']} to {batch.batch_id}"
            )
        if last_entry and batch.batch_id == last_entry["batch"]:
            return Load(*last_entry["load"])
        return self._enter(
            entry_key,
            "stream",
            last_entry and Load(*last_entry["load"]).delivery,
            batch=batch.batch_id,
        )

    def admit_withdrawal(self, delivery_number: int) -> Load:
        if delivery_number not in [load.delivery for load in self._loads()]:
            raise LoadConflictError(
                f"there is no delivery {delivery_number} to withdraw"
            )
        entry_key = f"withdrawal of delivery {delivery_number}"
        entry = self._entries().get(entry_key)
        return (
            Load(*entry["load"])
            if entry
            else self._enter(entry_key, "withdrawal", delivery_number)
        )

    def numbers(self, *kinds: str) -> list[int]:
        """Return the load numbers in the `log`, optionally filtered by `kinds`."""
        return [load.number for load in self._loads(*kinds)]

    def withdrawn(self) -> list[int]:
        return [load.delivery for load in self._loads("withdrawal")]

    def log(self) -> DataFrame:
        """Return one row for each delivery, each withdrawal and the latest batch of each stream."""
        rows = [
            (*entry["load"], entry["kind"], entry_key)
            for entry_key, entry in self._entries().items()
        ]
        return create_local_dataframe(
            self._spark,
            rows,
            "load long, delivery int, row_count long, kind string, subject string",
        )

    def _entries(self) -> State:
        return self._journal.state()

    def _loads(self, *kinds: str) -> list[Load]:
        return [
            Load(*entry["load"])
            for entry in self._entries().values()
            if entry["kind"] in kinds or not kinds
        ]

    def _enter(
        self,
        entry_key: str,
        kind: str,
        delivery_number: int | None,
        row_count: int | None = None,
        **details,
    ) -> Load:
        existing_loads = self._loads()
        if delivery_number is None:
            delivery_number = 1 + max(
                (load.delivery for load in existing_loads), default=0
            )
        load = Load(
            1 + max((load.number for load in existing_loads), default=0),
            delivery_number,
            row_count,
        )
        self._journal.record(
            {**self._entries(), entry_key: {"load": load, "kind": kind, **details}}
        )
        return load
