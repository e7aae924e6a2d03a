"""Numeric expressions: strict parsing, missing values and binning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, regexp_replace, translate, when

# Plain decimal or scientific notation. A cast alone would also accept `1600d`, `0x1p3` and `NaN`.
NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"

_CURRENCY_OR_UNIT = r"\A(?:\$|USD) ?| ?(?:USD|CC|CM3)\z"
_DECIMAL_COMMA = r"\A[+-]?(?:\d{1,3}(?:\.\d{3})++|\d++),\d\d?\z"
# A single comma before three digits could be a thousands or decimal separator, so it is not parsed.
_GROUPED_THOUSANDS = r"\A(?![+-]?\d++,\d{3}\z)[+-]?\d{1,3}(?:[,_ ]\d{3})++(?:\.\d++)?\z"


def to_number(text: Column) -> Column:
    """Parse text as a finite double. Invalid input, including decimal commas, units and overflow, gives null."""
    number = text.try_cast("double")
    # Adding zero turns -0.0 into 0.0.
    return when(
        text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number + 0.0
    )


def to_number_leniently(cleaned_text: Column) -> Column:
    """Parse like `to_number`, but also accept `$1,250.50`, `1.250,50`, `1_250` and `1250 CC`."""
    numeric_text = regexp_replace(cleaned_text, _CURRENCY_OR_UNIT, "")
    return to_number(
        when(numeric_text.rlike(_DECIMAL_COMMA), translate(numeric_text, ",.", "."))
        .when(
            numeric_text.rlike(_GROUPED_THOUSANDS), translate(numeric_text, ",_ ", "")
        )
        .otherwise(numeric_text)
    )


def to_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer. Return null on invalid input or overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def is_missing(number: Column) -> Column:
    """Return whether a floating-point value is null or NaN."""
    return number.isNull() | isnan(number)


def band(
    number: Column, bins: Sequence[tuple[float, str]], missing_label: str
) -> Column:
    """Return the label of the first bin containing `number`. Bins are (inclusive upper bound, label) pairs."""
    label = when(is_missing(number), missing_label)
    for upper_bound, name in bins:
        label = label.when(number <= upper_bound, name)
    return label
