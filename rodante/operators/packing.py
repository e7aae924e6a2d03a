"""Packing of many short string columns into one to reduce shuffle size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    expr,
    is_valid_utf8,
    isnull,
    lit,
    split,
    when,
)

_JOINED = "_joined_texts"
_APART = "_separate_texts"
_BETWEEN, _NULL = "\x1f", "\x1e"
_MIN_TEXTS = 8


@dataclass(frozen=True)
class Packing:
    """Losslessly packs the string columns in `texts` into one, delimited by a control character.

    In a shuffled row, a short string's offset and padding take more bytes than the string itself.
    The few rows for which the delimited encoding would be ambiguous fall back to an array.
    """

    columns: Sequence[str]
    texts: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, exclude: Sequence[str] = ()) -> "Packing":
        string_cols = [
            name
            for name, dtype in df.dtypes
            if dtype == "string" and name not in exclude
        ]
        return cls(df.columns, string_cols if len(string_cols) >= _MIN_TEXTS else [])

    def pack(self, df: DataFrame) -> DataFrame:
        if not self.texts:
            return df
        string_cols = [F.col(f"`{name}`") for name in self.texts]
        content = concat_ws(" ", *string_cols)
        is_packable = (
            is_valid_utf8(content)
            & ~content.contains(_BETWEEN)
            & ~content.contains(_NULL)
        )
        packed = when(
            is_packable,
            concat_ws(_BETWEEN, *[coalesce(col, lit(_NULL)) for col in string_cols]),
        )
        fallback_array = when(isnull(_JOINED), array(*string_cols))
        return (
            df.withColumn(_JOINED, packed)
            .withColumn(_APART, fallback_array)
            .drop(*self.texts)
        )

    def unpack(self, df: DataFrame) -> DataFrame:
        """Restore the columns in their original order, followed by any added since packing."""
        if self.texts:
            split_df = df.withColumn(_APART, coalesce(_APART, split(_JOINED, _BETWEEN)))
            template = f"IF({_JOINED} IS NOT NULL AND {_APART}[{{0}}] = '{_NULL}', NULL, {_APART}[{{0}}])"
            string_cols = {
                name: expr(template.format(index))
                for index, name in enumerate(self.texts)
            }
            df = split_df.withColumns(string_cols).drop(_JOINED, _APART)
        return df.select(
            *[f"`{name}`" for name in dict.fromkeys([*self.columns, *df.columns])]
        )
