"""An incrementally maintained summary of the current records by brand and province."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log10, when

from rodante.incremental.current_records import CurrentRecords
from rodante.operators.rows import sum_if, union_all
from rodante.registry.readings import parse_fields
from rodante.sources.lease import exclusive_lease
from rodante.sources.ledger import Load, LoadOrigin
from rodante.sources.loaded_table import LoadedTable

GROUP = ("marca", "provincia_nombre")
_SOURCE_FIELDS = ("marca", "canton", "avaluo")


def _signed_deltas(records: DataFrame, sign: int) -> DataFrame:
    avaluo = col("avaluo")
    magnitude = when(avaluo == 0, 0).otherwise(floor(log10(F.abs(avaluo)) / 3))
    return parse_fields(records, *GROUP, "avaluo").select(
        *GROUP,
        magnitude.alias("magnitude"),
        lit(sign).cast("long").alias("record_count"),
        (sign * avaluo).alias("avaluo_sum"),
    )


class BrandProvinceSummary:
    """Maintains totals by adding a delivery's upserted rows and subtracting the rows they replace.

    Partial sums are stored per order of magnitude (units, thousands, millions and so on).
    Otherwise an extreme appraisal would cause floating-point precision loss in its group's sum,
    which a later correction could not undo.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._spark, self._target = spark, target
        self._records = CurrentRecords(spark, target)
        self._summary = LoadedTable(spark, f"{target}/BRAND_PROVINCE_SUMMARY")

    def apply(self, df: DataFrame, origin: LoadOrigin = None) -> None:
        """Merge a delivery into the current records and their summary. A retry completes any unfinished writes."""
        with exclusive_lease(self._spark, self._target):
            load = self._records.ledger.admit(df, origin)
            if (
                self._records.needs(load)
                and self._summary.exists()
                and not self._missed_loads()
            ):
                self._follow(df, load)
            else:
                self._recount(df, load)

    def _missed_loads(self) -> list[int]:
        """Return the loads that another job or a failed run applied to the records but not to the summary."""
        merged_loads = filter(self._records.has_load, self._records.ledger.numbers())
        return [
            load_number
            for load_number in merged_loads
            if not self._summary.has_load(load_number)
        ]

    def _recount(self, df: DataFrame, load: Load) -> None:
        if self._records.needs(load):
            self._records.commit(self._records.changes(df, load), load)
        counts = _signed_deltas(self._records.read(), 1)
        for load_number in self._missed_loads():
            self._store([counts], load_number)
            counts = self._summary.read()

    def _follow(self, df: DataFrame, load: Load) -> None:
        changes = self._records.changes(df, load, _SOURCE_FIELDS)
        replaced_df = changes.winners.where(col("replaced").isNotNull()).select(
            "replaced.*"
        )
        # Commit the records first so that the summary can always be recomputed from them.
        self._records.commit(changes, load)
        upserts = self._records.just_stored(load)
        self._store(
            [
                self._summary.read(),
                _signed_deltas(upserts, 1),
                _signed_deltas(replaced_df, -1),
            ],
            load.number,
        )

    def _store(self, dfs: list[DataFrame], load_number: int) -> None:
        aggregates = [
            F.sum(name).alias(name) for name in ("record_count", "avaluo_sum")
        ]
        merged_df = union_all(dfs).groupBy(*GROUP, "magnitude").agg(*aggregates)
        self._summary.replace(merged_df.where(col("record_count") > 0), load_number)

    def read(self) -> DataFrame:
        """Return one row per brand and province that has current records."""
        return (
            self._summary.read()
            .groupBy(*GROUP)
            .agg(
                F.sum("record_count").alias("record_count"),
                sum_if(col("magnitude").isNotNull(), "record_count").alias(
                    "valued_count"
                ),
                F.sum("avaluo_sum").alias("avaluo_sum"),
            )
        )
