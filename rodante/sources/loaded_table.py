"""A Parquet table with exactly-once writes, keyed by load number."""

import logging
import math
import uuid
from collections import Counter
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    col,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from rodante import settings
from rodante.errors import NothingStoredError
from rodante.operators.packing import Packing
from rodante.operators.rows import last_per_key, union_all
from rodante.operators.sizing import Measured, measure_on_write
from rodante.operators.skew import preaggregate_hot_keys
from rodante.sources.files import Location, with_fixed_splits
from rodante.sources.journal import Journal, State, read_table_from_metadata

log = logging.getLogger(__name__)

# Number of appended parts in the same size tier that triggers compaction.
PARTS_PER_MERGE = 8

_BUCKET = "key_bucket"
_IS_OWN = "_is_own"
_MOST_BUCKETS = 1 << 16
_TASKS_PER_BUCKET = 4


def _add_load_to_ranges(spans: list[list[int]], load: int) -> list[list[int]]:
    """Merge a load number into inclusive [first, last] ranges, which keep state small for long-running streams."""
    merged: list[list[int]] = []
    for first, last in sorted([*spans, [load, load]]):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


def _size_tier(part: State) -> int:
    return int(math.log(part["rows"], PARTS_PER_MERGE))


class LoadedTable:
    """A single-writer table whose writes are identified by load numbers from a `Ledger`.

    Each load writes a new directory, a *part*, that is invisible to readers until it is committed to
    the journal. On retry, an interrupted load is rewritten and a committed one is skipped. The first
    part, or the latest replacement, is the *base*. Appended parts use size-tiered compaction, so their
    number grows logarithmically with their row count. The base is never compacted.

    With a `key`, large parts are hash-bucketed so that `read_near` can prune buckets.

    Parts are immutable, so a reader's snapshot is unaffected by later loads.
    Retention is the caller's responsibility: `unused_folders` lists the parts that new readers don't need.
    """

    def __init__(self, spark: SparkSession, location: str, key: Sequence[str] = ()):
        self._spark = spark
        self._location = location
        self._key = key
        self._journal = Journal(spark, location)

    def exists(self) -> bool:
        return self.part_count() > 0

    def part_count(self) -> int:
        return len(self._journal.state().get("parts", []))

    def has_load(self, load: int) -> bool:
        return any(
            first <= load <= last
            for first, last in self._journal.state().get("loads", [])
        )

    def needs(self, load: int) -> bool:
        """Return whether the load still needs to be written, logging a skip if it is already committed."""
        if self.has_load(load):
            log.info("load %d is already in %s; skipping it", load, self._location)
            return False
        return True

    def read(self) -> DataFrame:
        return self.measured().frame

    def measured(self) -> Measured:
        """Return the table with the size statistics recorded at write time."""
        return self._open(self._stored_state()["parts"])

    def base_and_appended(self) -> tuple[Measured, Measured | None]:
        """Return the base and the rows appended since (None if there are none)."""
        base, *appended = self._stored_state()["parts"]
        return self._open([base]), self._open(appended) if appended else None

    def last_part(self) -> DataFrame:
        """Return the rows written by the latest load."""
        return self._open([self._stored_state()["latest"]]).frame

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching `keys`, pruning buckets that none of the keys hash to."""
        state, paths = self._stored_state(), []
        max_buckets = max(part["buckets"] for part in state["parts"])
        bucket_ids = (
            [
                bucket
                for (bucket,) in keys.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
            if max_buckets > 1
            else []
        )
        for part in state["parts"]:
            part_path = self._folder(part)
            if part["buckets"] == 1:
                paths.append(part_path)
            else:
                bucket_dirs = {
                    f"{_BUCKET}={bucket % part['buckets']}" for bucket in bucket_ids
                }
                paths += [
                    f"{part_path}/{name}"
                    for name in bucket_dirs
                    & Location(self._spark, part_path).children().keys()
                ]
        return self._open([], paths).frame

    def gather_last(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        expected_rows: int,
        beside: DataFrame | None = None,
    ) -> DataFrame:
        """Return the last row per key by `order_by`, partitioned for a bucketed write of up to `expected_rows` rows.

        Large inputs are shuffled once into partitions of bounded size, however often the result is read.
        The same shuffle left-joins `beside`, which must have at most one row per key.
        """
        num_buckets = self._bucket_count(expected_rows)
        packing = Packing.of(rows, [*self._key, *order_by])
        packed_df, keys = packing.pack(rows), [*self._key]
        if num_buckets > 1:
            packed_df = preaggregate_hot_keys(
                packed_df,
                keys,
                lambda hot_df: last_per_key(hot_df, self._key, order_by),
            )
        last_row = max_by(
            struct(*packed_df.drop(*keys).columns),
            when(col(_IS_OWN), struct(*order_by)),
        )
        combined_df, extra_columns = packed_df.withColumn(_IS_OWN, lit(True)), []
        if beside is not None:
            combined_df, extra_columns = (
                union_all([combined_df, beside]),
                beside.drop(*keys).columns,
            )
        if num_buckets > 1:
            num_partitions = num_buckets * _TASKS_PER_BUCKET
            keys = [*keys, _BUCKET]
            combined_df = combined_df.withColumn(
                _BUCKET, self._bucket(num_partitions).cast("int")
            ).repartitionById(num_partitions, _BUCKET)
        aggregated_df = combined_df.groupBy(*keys).agg(
            last_row.alias("_row"),
            *[any_value(name, True).alias(name) for name in extra_columns],
        )
        latest_df = aggregated_df.where("_row IS NOT NULL").select(
            *self._key, "_row.*", *extra_columns
        )
        return packing.unpack(
            with_fixed_splits(latest_df)
            if num_buckets > 1 or extra_columns
            else latest_df
        )

    def append(
        self,
        rows: DataFrame,
        load: int,
        expected_rows: int = 0,
        is_gathered: bool = False,
    ) -> None:
        """Append `rows` unless this load is already committed. `expected_rows` determines the bucket count."""
        if not self.exists():
            self.replace(rows, load, expected_rows, is_gathered)
        elif self.needs(load):
            (base, *appended), part = self._stored_state()["parts"], self._write(
                rows, expected_rows, is_gathered
            )
            self._record(load, rows, part, [base, *self._merged([*appended, part])])

    def replace(
        self,
        rows: DataFrame,
        load: int,
        expected_rows: int = 0,
        is_gathered: bool = False,
    ) -> None:
        """Replace the table's contents unless this load is already committed. `rows` may derive from this table."""
        if self.needs(load):
            part = self._write(rows, expected_rows, is_gathered)
            self._record(load, rows, part, [part])

    def unused_folders(self) -> list[str]:
        """List the directories of replaced, compacted or uncommitted parts. Only call this while no load is running."""
        state = self._stored_state()
        active_names = {part["name"] for part in (*state["parts"], state["latest"])}
        names = Location(self._spark, self._location).children()
        return sorted(
            f"{self._location}/{name}"
            for name in names
            if name.startswith("part-") and name not in active_names
        )

    def _stored_state(self) -> State:
        if not self.exists():
            raise NothingStoredError(f"nothing has been loaded into {self._location}")
        return self._journal.state()

    def _record(
        self, load: int, rows: DataFrame, latest: State, parts: list[State]
    ) -> None:
        load_ranges = _add_load_to_ranges(self._journal.state().get("loads", []), load)
        self._journal.record(
            {
                "schema": rows.schema.jsonValue(),
                "parts": parts,
                "latest": latest,
                "loads": load_ranges,
            }
        )

    def _folder(self, part: State) -> str:
        return f"{self._location}/{part['name']}"

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(*self._key), lit(buckets))

    def _open(
        self, parts: Sequence[State], extra_paths: Sequence[str] = ()
    ) -> Measured:
        metadata = {
            "schema": self._stored_state()["schema"],
            "rows": sum(part["rows"] for part in parts),
            "bytes": sum((Counter(part["bytes"]) for part in parts), Counter()),
        }
        return read_table_from_metadata(
            self._spark, metadata, *map(self._folder, parts), *extra_paths
        )

    def _merged(self, parts: Sequence[State]) -> list[State]:
        parts = sorted((part for part in parts if part["rows"]), key=_size_tier)
        for tier_parts in (list(group) for _, group in groupby(parts, _size_tier)):
            if len(tier_parts) >= PARTS_PER_MERGE:
                table = self._open(tier_parts)
                num_files = math.ceil(
                    table.row_count / settings.get_task_rows(self._spark)
                )
                compacted_part = self._write(
                    table.frame.coalesce(num_files), table.row_count
                )
                return self._merged(
                    [
                        compacted_part,
                        *(part for part in parts if part not in tier_parts),
                    ]
                )
        return parts

    def _bucket_count(self, expected_rows: int) -> int:
        full_buckets = (
            expected_rows // (_TASKS_PER_BUCKET * settings.get_task_rows(self._spark))
            if self._key
            else 0
        )
        return min(1 << full_buckets.bit_length(), _MOST_BUCKETS)

    def _write(
        self, rows: DataFrame, expected_rows: int, is_gathered: bool = False
    ) -> State:
        part = {
            "name": f"part-{uuid.uuid4().hex}",
            "buckets": self._bucket_count(expected_rows),
        }
        output_df = rows
        if part["buckets"] > 1:
            output_df = rows.withColumn(_BUCKET, self._bucket(part["buckets"]))
            if not is_gathered:
                packing = Packing.of(output_df)
                output_df = packing.unpack(
                    packing.pack(output_df).hint("rebalance", _BUCKET)
                )

        def write_part(observed_df: DataFrame) -> DataFrame:
            partition_col = _BUCKET if part["buckets"] > 1 else None
            observed_df.write.parquet(
                self._folder(part), partitionBy=partition_col, compression="zstd"
            )
            return rows

        write_stats = measure_on_write(output_df, write_part)
        log.info("wrote %d rows to %s", write_stats.row_count, self._folder(part))
        return {
            **part,
            "rows": write_stats.row_count,
            "bytes": write_stats.column_bytes,
        }
