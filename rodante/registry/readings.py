"""Field parsers shared by all jobs so that source values are parsed consistently.

A *stored* value is the unmodified source string. A *raw* value has null tokens replaced with null.
*Stripped* and *cleaned* values are derived from the raw value.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring, when

from rodante.errors import require_columns
from rodante.functions.codes import decode
from rodante.functions.dates import parse_date
from rodante.functions.numbers import band, to_number
from rodante.functions.text import clean, is_null_token, null_if_token, strip
from rodante.operators.dimension import POSITION
from rodante.operators.rows import select_once
from rodante.registry.fields import (
    MODEL_FIELDS,
    PROFILE_FIELDS,
    PROVINCES,
    SIZE_BANDS,
    UNKNOWN_PROVINCE,
    UNKNOWN_SIZE,
)


@cache
def raw(field: str) -> Column:
    """Return the stored value, or null if it is a null token."""
    return null_if_token(col(field))


@cache
def stripped(field: str) -> Column:
    """Return the raw value without leading or trailing whitespace."""
    return when(~is_null_token(col(field)), strip(col(field)))


@cache
def cleaned(field: str) -> Column:
    """Return the raw value, stripped and uppercased."""
    return when(~is_null_token(col(field)), clean(col(field)))


@cache
def number(field: str) -> Column:
    """Parse the field as a double, returning null for invalid values."""
    return to_number(col(field))


@cache
def month_first(field: str) -> Column:
    """Parse a date month-first, as the warehouse load does: `05/03/24` is 3 May."""
    return parse_date(col(field))


@cache
def day_first(field: str) -> Column:
    """Parse a date day-first, as documented by the registry: `05/03/24` is 5 March."""
    return parse_date(col(field), day_first=True)


@cache
def record_code(field: str) -> Column:
    """Return the stripped code if it is all digits and nonzero. Placeholders such as `S/N` become null."""
    code = strip(col(field))
    return when(code.rlike(r"\A0*+[1-9]\d*+\z"), code)


def province_code(canton: Column, start: int = 1, length: int = 2) -> Column:
    """Extract the province code from a stripped canton code."""
    return substring(canton, start, length)


def province_name(code: Column, provinces: Mapping[str, str] = PROVINCES) -> Column:
    """Map a province code to its name, defaulting to `UNKNOWN_PROVINCE`. Never returns null."""
    return decode(code, provinces, UNKNOWN_PROVINCE)


@cache
def province(field: str = "canton") -> Column:
    """Return the province name for a stored or already stripped canton code."""
    return province_name(province_code(strip(col(field))))


@cache
def size_band(column: str = "cilindraje") -> Column:
    """Return the engine-size label for a displacement column, which must already be numeric."""
    return band(col(column), SIZE_BANDS, UNKNOWN_SIZE)


# Maps each output column to its default (parser, source field).
FIELD_PARSERS = {
    **{
        name: (raw, name)
        for name in ("categoria", "anio_modelo", "clase", "sub_clase", "tipo")
    },
    **{
        name: (cleaned, name)
        for name in (*MODEL_FIELDS, "pais", "tipo_combustible", *PROFILE_FIELDS)
    },
    "canton": (stripped, "canton"),
    "pais_raw": (raw, "pais"),
    "canton_raw": (raw, "canton"),
    "provincia_nombre": (province, "canton"),
    "avaluo": (number, "avaluo"),
    "cilindraje": (number, "cilindraje"),
    "fecha": (month_first, "fecha_proceso"),
    "record_code": (record_code, "codigo_vehiculo"),
}


@cache
def reading(name: str) -> Column:
    """Return the parsed column for `name`. Columns with no parser, such as `row_ord`, pass through unchanged."""
    parser, field = FIELD_PARSERS.get(name, (col, name))
    return parser(field).alias(name)


def _source_fields(names: Sequence[str]) -> list[str]:
    return list(
        dict.fromkeys(
            FIELD_PARSERS[name][1] if name in FIELD_PARSERS else name for name in names
        )
    )


def parse_fields(rows: DataFrame, *names: str, **extra_columns: Column) -> DataFrame:
    """Parse and select the named columns from source rows, followed by any `extra_columns`.

    Fails fast with `MissingColumnsError` if the source field of a named column is missing.
    """
    require_columns(rows.columns, _source_fields(names))
    return select_once(
        rows,
        *map(reading, names),
        *[expr.alias(name) for name, expr in extra_columns.items()]
    )


def parse_first_occurrences(rows: DataFrame, *names: str) -> DataFrame:
    """Deduplicate on the source fields, keeping the lowest `row_ord`, then apply `parse_fields`.

    The result includes `row_ord`. Dimensions only need first occurrences, so this avoids cleaning duplicates.
    """
    fields = _source_fields(names)
    require_columns(rows.columns, [POSITION, *fields])
    return parse_fields(
        rows.groupBy(*fields).agg(F.min(POSITION).alias(POSITION)), POSITION, *names
    )
