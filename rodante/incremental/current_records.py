"""Maintain the latest version of each record, handling out-of-order corrections."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnull,
    least,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from rodante.errors import LoadConflictError
from rodante.operators.dimension import POSITION
from rodante.operators.lookup import bloom_filter_lookup
from rodante.operators.rows import last_per_key, union_all
from rodante.operators.sizing import repartition_by_size, materialize
from rodante.registry.fields import FIELDS
from rodante.registry.readings import reading
from rodante.session import run_concurrently
from rodante.sources.lease import exclusive_lease
from rodante.sources.ledger import Ledger, Load, LoadOrigin
from rodante.sources.loaded_table import LoadedTable

# Sort order for the versions of a record. The last version is the current one.
VERSION_ORDER = ("received_at", "delivery", POSITION)

# Compact the table once appended changes exceed this fraction of the base row count.
COMPACTION_THRESHOLD = 0.25

# The most recently stored row of a record takes precedence. A row with a null delivery is a tombstone.
_LOAD_ID_COLUMN = "stored_by_load"
_HAS_VERSION = "delivery IS NOT NULL"


def _versions(df: DataFrame, delivery: int) -> DataFrame:
    versions = df.select(
        reading("record_code"),
        lit(delivery).alias("delivery"),
        POSITION,
        "received_at",
        *FIELDS,
    )
    return versions.where(col("record_code").isNotNull())


def get_latest_versions(df: DataFrame, delivery: int) -> DataFrame:
    """Return the latest row per record code in one delivery, with its 20 raw fields."""
    return last_per_key(_versions(df, delivery), ["record_code"], VERSION_ORDER)


def _resolve_current_rows(stored_df: DataFrame) -> DataFrame:
    """Return the current row per record, ranking by version alone if the table has no load ID column.

    Each load writes one row per record, so window partitions stay small. Columns pruned downstream are not shuffled.
    """
    order = [
        desc(name)
        for name in (_LOAD_ID_COLUMN, *VERSION_ORDER)
        if name in stored_df.columns
    ]
    ranked = stored_df.withColumn(
        "_rank", row_number().over(Window.partitionBy("record_code").orderBy(*order))
    )
    return ranked.where(f"_rank = 1 AND {_HAS_VERSION}").drop("_rank", _LOAD_ID_COLUMN)


@dataclass(frozen=True)
class Changes:
    """The rows to upsert from a delivery, each with the row it supersedes in the `replaced` struct.

    `at_most` is an upper bound on the number of upserted rows. For `is_gathered`, see `LoadedTable`.
    """

    winners: DataFrame
    at_most: int
    is_gathered: bool = False


def _with_row_count(load: Load, df: DataFrame) -> Load:
    """Return the load with `row_count` set for task sizing. The ledger does not count streaming micro-batches."""
    return load._replace(row_count=df.count()) if load.row_count is None else load


def _version_struct(replaced_fields: Sequence[str]) -> Column:
    return struct(*VERSION_ORDER, "first_delivery", *replaced_fields)


def _initial_load_changes(
    latest_df: DataFrame, load: Load, replaced_fields: Sequence[str] = ()
) -> Changes:
    """Build the changes for a load into an empty table. `latest_df` must already be partitioned for writing."""
    inserts = latest_df.withColumn("first_delivery", lit(load.delivery))
    null_struct = when(lit(False), _version_struct(replaced_fields))
    return Changes(
        inserts.withColumn("replaced", null_struct), load.row_count, is_gathered=True
    )


class CurrentRecords:
    """A merge-on-read table with one row per record code: its latest version and its `first_delivery`.

    A merge appends only the upserted rows, and reads merge them with the base. A small delivery
    therefore scans only a few columns of the buckets that contain its codes. The table is compacted
    only once the changes exceed `COMPACTION_THRESHOLD` of the base.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._spark, self._target = spark, target
        self._records = LoadedTable(
            spark, f"{target}/CURRENT_RECORDS", key=["record_code"]
        )
        self.ledger = Ledger(spark, target)
        self.uncoded = LoadedTable(spark, f"{target}/UNCODED_RECORDS")

    def has_load(self, load_number: int) -> bool:
        return self._records.has_load(load_number)

    def needs(self, load: Load) -> bool:
        return self._records.needs(load.number)

    def read(self) -> DataFrame:
        base, changes = self._records.base_and_appended()
        base_df = base.frame.drop(_LOAD_ID_COLUMN)
        if changes is None:
            return base_df
        unchanged_df = bloom_filter_lookup(
            base_df, changes.select("record_code"), ["record_code"], "left_anti"
        )
        changes_df = repartition_by_size(
            changes.frame, ["record_code"], changes.total_bytes
        )
        return unchanged_df.unionByName(_resolve_current_rows(changes_df))

    def just_stored(self, load: Load) -> DataFrame:
        """Return the rows upserted by `load`, which must be the most recently committed load."""
        return (
            self._records.last_part()
            .where(col(_LOAD_ID_COLUMN) == load.number)
            .drop(_LOAD_ID_COLUMN)
        )

    def merge(self, df: DataFrame, origin: LoadOrigin = None) -> Load:
        """Idempotently upsert a delivery or batch. Older versions never overwrite newer ones.

        Rows without a record code are stored in a separate table.
        """
        with exclusive_lease(self._spark, self._target):
            load = self.ledger.admit(df, origin)
            null_key_df = df.where(reading("record_code").isNull()).withColumn(
                "delivery", lit(load.delivery)
            )
            run_concurrently(
                self._spark,
                lambda: self._apply(df, load),
                lambda: self.uncoded.append(null_key_df, load.number),
            )
        return load

    def _apply(self, df: DataFrame, load: Load) -> None:
        if self.needs(load):
            self.commit(self.changes(df, load), load)

    def _latest(self, df: DataFrame, load: Load) -> DataFrame:
        return self._records.gather_last(
            _versions(df, load.delivery), VERSION_ORDER, load.row_count
        )

    def changes(
        self, df: DataFrame, load: Load, replaced_fields: Sequence[str] = ()
    ) -> Changes:
        """Compute a load's changes without committing them, including the `replaced_fields` of superseded rows."""
        load = _with_row_count(load, df)
        if not self._records.exists():
            return _initial_load_changes(self._latest(df, load), load, replaced_fields)

        versions = _versions(df, load.delivery)
        codes = materialize(versions.select("record_code").distinct())
        stored_df = self._records.read_near(codes.frame).drop(
            *set(FIELDS).difference(replaced_fields)
        )
        matched_df = bloom_filter_lookup(stored_df, codes, ["record_code"], "left_semi")
        current_df = _resolve_current_rows(matched_df).select(
            "record_code", _version_struct(replaced_fields).alias("replaced")
        )
        current_version = struct(
            *[col("replaced")[name].alias(name) for name in VERSION_ORDER]
        )
        upserts = (
            self._records.gather_last(
                versions, VERSION_ORDER, load.row_count, beside=current_df
            )
            .where(
                col("replaced").isNull() | (struct(*VERSION_ORDER) > current_version)
            )
            .withColumn(
                "first_delivery", least("replaced.first_delivery", lit(load.delivery))
            )
        )
        return Changes(upserts, codes.row_count, is_gathered=True)

    def commit(self, changes: Changes, load: Load) -> None:
        """Write the changes. The table must not have been modified since they were computed."""
        upserts = changes.winners.drop("replaced").withColumn(
            _LOAD_ID_COLUMN, lit(load.number).cast("long")
        )
        if self._is_due_for_rewrite(changes):
            self._rewrite(
                upserts if changes.is_gathered else materialize(upserts).frame, load
            )
        else:
            self._records.append(
                upserts, load.number, changes.at_most, changes.is_gathered
            )

    def _rewrite(self, upserts: DataFrame, load: Load) -> None:
        codes = materialize(upserts.select("record_code"))
        unchanged_df = bloom_filter_lookup(
            self.read(), codes, ["record_code"], "left_anti"
        )
        max_rows = self._records.measured().row_count + codes.row_count
        self._records.replace(
            union_all([unchanged_df, upserts.where(_HAS_VERSION)]),
            load.number,
            max_rows,
        )

    def _is_due_for_rewrite(self, changes: Changes) -> bool:
        if not self._records.exists():
            return False
        base, appended = self._records.base_and_appended()
        return (
            changes.at_most + (appended.row_count if appended else 0)
            > COMPACTION_THRESHOLD * base.row_count
        )


class RevertibleRecords(CurrentRecords):
    """Current records that also retain each delivery's record versions, so that a delivery can be rolled back."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self._versions = LoadedTable(
            spark, f"{target}/RECORD_VERSIONS", key=["record_code"]
        )

    def _apply(self, df: DataFrame, load: Load) -> None:
        load = _with_row_count(load, df)
        get_latest = cache(lambda: self._latest(df, load))
        if self._versions.needs(load.number):
            self._versions.append(
                get_latest(), load.number, load.row_count, is_gathered=True
            )
        if self.needs(load):
            self.commit(
                (
                    self.changes(df, load)
                    if self._records.exists()
                    else _initial_load_changes(get_latest(), load)
                ),
                load,
            )

    def withdraw(self, delivery: int) -> None:
        """Roll back a delivery as if it had never been loaded. Resubmitting it does not restore it."""
        with exclusive_lease(self._spark, self._target):
            for load_number in self.ledger.numbers("delivery", "stream"):
                if self._records.has_load(load_number) != self._versions.has_load(
                    load_number
                ):
                    raise LoadConflictError(
                        f"load {load_number} is unfinished, or was merged without keeping its versions"
                    )
            load = self.ledger.admit_withdrawal(delivery)
            if not self.needs(load):
                return
            withdrawn_df = self._versions.read().where(col("delivery") == delivery)
            codes = materialize(withdrawn_df.select("record_code").distinct())
            remaining_df = self._versions.read_near(codes.frame).where(
                ~col("delivery").isin(self.ledger.withdrawn())
            )
            # A key-only row sorts before all versions, so it becomes a tombstone only if no version remains.
            versions = union_all(
                [
                    bloom_filter_lookup(
                        remaining_df, codes, ["record_code"], "left_semi"
                    ),
                    codes.frame,
                ]
            )
            latest = max_by(struct(*versions.columns), struct(*VERSION_ORDER)).alias(
                "latest"
            )
            restored_df = versions.groupBy("record_code").agg(
                latest, F.min("delivery").alias("first_delivery")
            )
            self.commit(
                Changes(
                    restored_df.select("latest.*", "first_delivery"), codes.row_count
                ),
                load,
            )


def classify_withdrawal_effects(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Label each record in `before_df` as kept, restored or removed, and attach its values from `after_df`."""
    current_df = after_df.select(
        "record_code",
        "delivery",
        POSITION,
        "received_at",
        *map(reading, ["canton", "avaluo"]),
    )
    effect = (
        when(isnull("delivery"), "removed")
        .when(expr("delivery = earlier"), "kept")
        .otherwise("restored")
    )
    joined_df = before_df.select("record_code", col("delivery").alias("earlier")).join(
        current_df, "record_code", "left"
    )
    return joined_df.select(
        "record_code", effect.alias("effect"), *current_df.columns[1:]
    )
