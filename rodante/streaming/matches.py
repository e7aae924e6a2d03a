"""Stateful streaming jobs that deduplicate records and match corrections to registrations."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit, struct, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from rodante.functions.dates import MICROS_PER_DAY, periods_since_epoch
from rodante.functions.text import fingerprint
from rodante.operators.dimension import POSITION
from rodante.operators.lookup import lookup, bloom_filter_lookup
from rodante.operators.packing import Packing
from rodante.operators.pair_join import pair_join
from rodante.operators.sizing import materialize
from rodante.registry.fields import FIELDS
from rodante.registry.readings import raw, parse_fields
from rodante.sources.loaded_table import LoadedTable
from rodante.streaming.job import StreamJob

CORRECTION_WINDOW_MICROS = 30 * MICROS_PER_DAY


class Deduplication(StreamJob):
    """Emits each distinct record once, no matter how far apart its duplicates arrive.

    RocksDB stores a 32-byte fingerprint per record instead of its 20 fields. Spark's streaming
    deduplication shuffles all duplicates of a record to one task, so each Arrow batch is
    deduplicated first to limit skew.
    """

    has_large_state = True
    table_name = "DISTINCT_RECORDS"

    def writer(self, registrations: DataFrame) -> DataStreamWriter:
        records = registrations.select(*[raw(name).alias(name) for name in FIELDS])
        fingerprinted = records.withColumn("fingerprint", fingerprint(*FIELDS))

        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.take(
                    pc.index_in(
                        pc.unique(batch["fingerprint"]), value_set=batch["fingerprint"]
                    )
                )

        packing = Packing.of(fingerprinted)
        packed = packing.pack(fingerprinted)
        locally_deduped = packed.mapInArrow(deduplicate_batches, packed.schema)
        deduped = packing.unpack(locally_deduped.dropDuplicates(["fingerprint"])).drop(
            "fingerprint"
        )
        sink = deduped.writeStream.format("parquet").option("compression", "zstd")
        return sink.option("path", f"{self.target}/{self.table_name}")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.target}/{self.table_name}")


def _prepare_match_events(df: DataFrame, is_correction: bool) -> DataFrame:
    event_cols = {
        "is_correction": lit(is_correction),
        "period": periods_since_epoch(col("received_at"), CORRECTION_WINDOW_MICROS),
        "micros": unix_micros("received_at"),
    }
    return parse_fields(
        df, "record_code", POSITION, "avaluo", "canton", **event_cols
    ).where(col("record_code").isNotNull())


def _join_new_pairs(events: DataFrame) -> DataFrame:
    """Join new registrations to all corrections and old registrations to new corrections, based on `is_new`."""
    payload = struct(POSITION, "micros", "avaluo", "canton")
    period = col("period")
    registrations = events.where("NOT is_correction").select(
        "record_code", "period", "is_new", payload.alias("old")
    )
    corrections = events.where("is_correction").select(
        "record_code",
        explode(array(period, period - 1)).alias("period"),
        expr("explode(IF(is_new, array(true, false), array(true))) AS is_new"),
        payload.alias("new"),
    )
    pairs = pair_join(registrations, corrections, ["record_code", "period", "is_new"])
    return pairs.where(
        expr("new.micros - old.micros").between(0, CORRECTION_WINDOW_MICROS)
    ).selectExpr(
        f"old.{POSITION}",
        f"new.{POSITION} AS update_row_ord",
        "record_code",
        "old.avaluo AS old_avaluo",
        "new.avaluo AS new_avaluo",
        "NOT (old.canton <=> new.canton) AS canton_changed",
    )


class CorrectionMatch(StreamJob):
    """Matches each correction to registrations with the same record code from the preceding 30 days.

    Each row from either stream is stored once, in a table keyed by record code. Each micro-batch is
    joined to itself and to the stored rows with the same codes. A skewed code is spread across
    tasks in proportion to the number of pairs it produces.
    """

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.statements = LoadedTable(
            spark, f"{target}/CODED_STATEMENTS", key=["record_code"]
        )
        self._pairs = LoadedTable(spark, f"{target}/CORRECTION_PAIRS")

    def writer(
        self, registrations: DataFrame, corrections: DataFrame
    ) -> DataStreamWriter:
        return self.for_each_load(
            _prepare_match_events(registrations, False).union(
                _prepare_match_events(corrections, True)
            ),
            self._match,
        )

    def _candidates(self, new_events: DataFrame) -> DataFrame:
        """Return new and stored events for the batch's record codes that have a correction, since no others can match."""
        events = new_events.withColumn("is_new", lit(True))
        corrections = events.where("is_correction")
        if self.statements.exists():
            stored_events = self.statements.read_near(new_events).withColumn(
                "is_new", lit(False)
            )
            batch_codes = new_events.select("record_code").distinct()
            stored_corrections = lookup(
                stored_events.where("is_correction"),
                batch_codes,
                ["record_code"],
                "left_semi",
            )
            corrections = materialize(corrections.unionByName(stored_corrections)).frame
            events = events.unionByName(stored_events)
        corrected_codes = corrections.select("record_code").distinct()
        registrations = bloom_filter_lookup(
            events.where("NOT is_correction"),
            corrected_codes,
            ["record_code"],
            "left_semi",
        )
        return corrections.unionByName(materialize(registrations).frame)

    def _match(self, batch_df: DataFrame, load_id: int) -> None:
        new_events = materialize(batch_df)
        if self._pairs.needs(load_id):
            self._pairs.append(
                _join_new_pairs(self._candidates(new_events.frame)), load_id
            )
        # Store the events last, so that a replayed batch is never joined to its own stored rows.
        self.statements.append(new_events.frame, load_id, new_events.row_count)

    def read(self) -> DataFrame:
        return self._pairs.read()
