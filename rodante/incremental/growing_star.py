"""An incrementally loaded, conformed star schema with stable surrogate keys and append-only facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rodante.operators.dimension import POSITION, Dimension
from rodante.operators.lookup import lookup
from rodante.operators.sizing import Measured, materialize
from rodante.plans.star import (
    FACT,
    FACT_COLUMNS,
    TABLES,
    Mode,
    StoredTables,
    resolve_source_keys,
)
from rodante.registry.readings import parse_first_occurrences
from rodante.session import map_concurrently
from rodante.sources.lease import exclusive_lease
from rodante.sources.ledger import Ledger, Load, LoadOrigin
from rodante.sources.loaded_table import LoadedTable

DIMENSIONS = Mode.CONFORMED.dimensions


def dimension_table(
    spark: SparkSession, target: str, dimension: Dimension
) -> LoadedTable:
    return LoadedTable(spark, f"{target}/{dimension.name}", key=dimension.identity)


def _prune_dimension(
    table: LoadedTable, members: DataFrame, dimension: Dimension
) -> Measured:
    """Filter a large dimension to a small delivery's members, using bucket pruning and no shuffle."""
    stored = table.measured()
    if stored.fits_broadcast:
        return stored
    natural_keys = materialize(members.select(*dimension.identity))
    if not natural_keys.fits_broadcast:
        return stored
    return materialize(
        lookup(
            table.read_near(natural_keys.frame),
            natural_keys,
            dimension.identity,
            "left_semi",
        )
    )


def extend_dimension(
    table: LoadedTable, dimension: Dimension, df: DataFrame, load: Load
) -> Measured:
    """Append a load's new members, assigning surrogate keys that continue from the existing ones.

    Each member records its `first_delivery`. Returns stored members, including at least all those in `df`.
    """
    members = dimension.members(parse_first_occurrences(df, *dimension.identity))
    if not table.exists() or not table.measured().fits_broadcast:
        # Materialize the members, which are read up to three times when the dimension is large.
        members = materialize(members).frame
    if table.needs(load.number):
        new_members, last_key = members, 0
        if table.exists():
            existing_keys = _prune_dimension(table, members, dimension).select(
                *dimension.identity
            )
            new_members = lookup(
                members, existing_keys, dimension.identity, "left_anti"
            )
            last_key = table.measured().row_count
        new_members = materialize(new_members)
        inserts = dimension.keyed(new_members, last_key).withColumn(
            "first_delivery", lit(load.delivery)
        )
        table.append(inserts, load.number, new_members.row_count)
    return _prune_dimension(table, members, dimension)


class IncrementalStar:
    """The five star schema tables under one target. Each loads a delivery or batch exactly once."""

    def __init__(self, spark: SparkSession, target: str):
        self._spark = spark
        self._target = target
        self._ledger = Ledger(spark, target)
        self._tables = {
            dimension.name: dimension_table(spark, target, dimension)
            for dimension in DIMENSIONS
        }
        self._tables[FACT] = LoadedTable(spark, f"{target}/{FACT}")

    def add_members(
        self, dimension: Dimension, df: DataFrame, origin: LoadOrigin = None
    ) -> DataFrame:
        """Append new members to a single dimension and return the stored table."""
        with exclusive_lease(self._spark, self._target):
            extend_dimension(
                self._tables[dimension.name],
                dimension,
                df,
                self._ledger.admit(df, origin),
            )
        return self._tables[dimension.name].read()

    def add(self, df: DataFrame, origin: LoadOrigin = None) -> None:
        """Append new dimension members, then the facts. A retry skips writes that have already completed."""
        with exclusive_lease(self._spark, self._target):
            load = self._ledger.admit(df, origin)
            if not self._tables[FACT].needs(load.number):
                return

            def load_dimension(dimension: Dimension) -> tuple[str, Measured]:
                return dimension.name, extend_dimension(
                    self._tables[dimension.name], dimension, df, load
                )

            dimension_tables = dict(
                map_concurrently(self._spark, load_dimension, DIMENSIONS)
            )
            facts = resolve_source_keys(
                df, DIMENSIONS, dimension_tables, [POSITION, *FACT_COLUMNS], "inner"
            )
            self._tables[FACT].append(
                facts.select(lit(load.delivery).alias("delivery"), "*"), load.number
            )

    def tables(self) -> StoredTables:
        """Return the stored tables. The fact table is opened first, so its foreign keys resolve even during a load."""
        return {name: self._tables[name].measured() for name in reversed(TABLES)}
