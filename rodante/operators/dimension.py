"""Dimensions with dense surrogate keys assigned in order of first occurrence."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rodante.operators.lookup import lookup
from rodante.operators.ordered import number_rows
from rodante.operators.sizing import Measured
from rodante.operators.skew import KeySource

POSITION = "row_ord"
FIRST_POSITION = "first_row_ord"


def first_occurrences(
    df: DataFrame, columns: Sequence[str], *measures: Column
) -> DataFrame:
    """Return the distinct values of `columns`, including nulls, each with its earliest row position."""
    return df.groupBy(*columns).agg(F.min(POSITION).alias(FIRST_POSITION), *measures)


def assign_surrogate_keys(
    members: DataFrame | Measured, key_col: str, offset: int = 0
) -> DataFrame:
    """Assign consecutive surrogate keys to the result of `first_occurrences`, starting at `offset` + 1."""
    numbered_df = number_rows(members, [FIRST_POSITION], key_col)
    return numbered_df.select(
        (col(key_col) + offset).alias(key_col), *numbered_df.drop(key_col).columns
    )


@dataclass(frozen=True)
class Dimension:
    """Defines how to build a dimension from typed rows and how to look up its surrogate keys.

    Attributes:
        name: the table name.
        key: the surrogate key column.
        natural_key: the stored attributes that a source row must match.
        describe: returns additional attributes, derived from the natural key once per member.
        told_apart_by: columns that distinguish members but are not stored.
        looked_up_by: maps an attribute to the source column to join on, where their names differ.
        has_null_member: whether rows with a null in the natural key produce a member.
    """

    name: str
    key: str
    natural_key: tuple[str, ...]
    describe: Callable[[], list[Column]] = list
    told_apart_by: tuple[str, ...] = ()
    looked_up_by: Mapping[str, str] = field(default_factory=dict)
    has_null_member: bool = True

    @property
    def identity(self) -> tuple[str, ...]:
        """The typed source columns that uniquely identify a member."""
        return self.natural_key + self.told_apart_by

    @property
    def lookup_columns(self) -> tuple[str, ...]:
        """The typed source columns used as join keys in the dimension lookup."""
        return tuple(self.looked_up_by.get(name, name) for name in self.natural_key)

    def members(self, df: DataFrame) -> DataFrame:
        """Return the distinct members in `df` with their first positions, without surrogate keys."""
        if not self.has_null_member:
            df = df.dropna(subset=list(self.natural_key))
        return first_occurrences(df, self.identity)

    def keyed(self, members: DataFrame | Measured, offset: int = 0) -> DataFrame:
        """Return the dimension rows for `members`, with surrogate keys starting at `offset` + 1."""
        return assign_surrogate_keys(members, self.key, offset).select(
            self.key, *self.natural_key, *self.describe()
        )

    def build(self, df: DataFrame) -> DataFrame:
        """Build the full dimension from `df`, with surrogate keys 1..N."""
        return self.keyed(self.members(df))

    def resolve(
        self,
        df: DataFrame,
        dim_table: Measured,
        how: str = "left",
        keys_from: KeySource | None = None,
    ) -> DataFrame:
        """Add the surrogate key of every matching member in `dim_table`. See `lookup` for the options."""
        members = dim_table.select(
            self.key, **dict(zip(self.lookup_columns, self.natural_key))
        )
        return lookup(df, members, self.lookup_columns, how, keys_from)
