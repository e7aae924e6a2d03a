"""DuckDB SQL equivalents of the field parsers in `rodante.registry.readings`.

Each package's `sql` module builds its reference queries from these fragments. The tests run
those queries to verify the Spark results independently; no Spark job uses them.
"""

from collections.abc import Iterable

from rodante.functions.text import NULL_TOKENS
from rodante.registry.fields import (
    PROFILE_FIELDS,
    PROVINCES,
    SIZE_BANDS,
    UNKNOWN_PROVINCE,
    UNKNOWN_SIZE,
    VEHICLE_FIELDS,
)

_SPACE = (
    "["
    + "".join(
        f"\\x{{{code_point:x}}}"
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    )
    + "]"
)
NULL_TOKENS_SQL = ", ".join(f"'{token}'" for token in NULL_TOKENS)

ASCII_SPACE = r"[\x09-\x0d ]"
VEHICLE_COLUMNS = ", ".join(VEHICLE_FIELDS)
PROFILE_COLUMNS = ", ".join(PROFILE_FIELDS)


def raw(cell: str) -> str:
    return f"(CASE WHEN {cell} NOT IN ({NULL_TOKENS_SQL}) THEN {cell} END)"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def stripped(cell: str) -> str:
    return strip(raw(cell))


def upper(text: str) -> str:
    return f"upper(replace({text}, 'ß', 'SS'))"


def cleaned(cell: str) -> str:
    return upper(stripped(cell))


def number(cell: str) -> str:
    number_pattern = rf"^{ASCII_SPACE}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){ASCII_SPACE}*$"
    value = f"TRY_CAST(regexp_extract({cell}, '{number_pattern}', 1) AS DOUBLE)"
    return f"(CASE WHEN isfinite({value}) THEN {value} + 0.0 END)"


def _parse_date(cell: str, month_day_indexes: Iterable[tuple[int, int]]) -> str:
    text = strip(cell)

    def split_part(separator: str, index: int) -> str:
        return f"split_part(left({text}, 10), '{separator}', {index})"

    def try_make_date(year: str, month: str, day: str) -> str:
        return f"TRY(make_date(nullif(({year})::INT, 0), {month}::INT, {day}::INT))"

    year = f"lpad({split_part('/', 3)}, 4, '20')"
    candidates = ", ".join(
        try_make_date(year, split_part("/", month_idx), split_part("/", day_idx))
        for month_idx, day_idx in month_day_indexes
    )
    time_pattern = "([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
    return f"""(CASE
        WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{2}}|[0-9]{{4}})')
        THEN coalesce({candidates})
        WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{time_pattern}')
        THEN {try_make_date(split_part('-', 1), split_part('-', 2), split_part('-', 3))} END)"""


def month_first(cell: str) -> str:
    return _parse_date(cell, [(1, 2), (2, 1)])


def day_first(cell: str) -> str:
    return _parse_date(cell, [(2, 1)])


def record_code(cell: str = "codigo_vehiculo") -> str:
    return f"(CASE WHEN regexp_full_match({strip(cell)}, '[0-9]*[1-9][0-9]*') THEN {strip(cell)} END)"


def lookup_province(code: str) -> str:
    return (
        f"(CASE {code} "
        + " ".join(f"WHEN '{key}' THEN '{name}'" for key, name in PROVINCES.items())
        + " END)"
    )


def province(canton: str) -> str:
    return f"coalesce({lookup_province(f'left({canton}, 2)')}, '{UNKNOWN_PROVINCE}')"


def size_band(displacement: str) -> str:
    when_clauses = " ".join(
        f"WHEN {displacement} <= '{bound}'::DOUBLE THEN '{label}'"
        for bound, label in SIZE_BANDS
    )
    return f"(CASE {when_clauses} ELSE '{UNKNOWN_SIZE}' END)"


def same(left: str, right: str, columns: Iterable[str]) -> str:
    """Build a null-safe join condition on `columns`."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )


def cells(table: str, fields: Iterable[str]) -> str:
    """Build a subquery that unpivots `fields` into (`row_ord`, `field_name`, `stored`) rows."""
    selects = [
        f"SELECT row_ord, '{name}' AS field_name, {name} AS stored FROM {table}"
        for name in fields
    ]
    return "(" + " UNION ALL ".join(selects) + ")"


def typed_select_list() -> str:
    """Build a SELECT list of all the standard parsed columns."""
    raw_exprs = [
        f"{raw(name)} AS {name}"
        for name in ("categoria", "anio_modelo", "clase", "sub_clase", "tipo")
    ]
    cleaned_exprs = [
        f"{cleaned(name)} AS {name}"
        for name in ("marca", "modelo", "pais", "tipo_combustible", *PROFILE_FIELDS)
    ]
    return f"""{', '.join(raw_exprs + cleaned_exprs)},
        {stripped('canton')} AS canton, {province(stripped('canton'))} AS provincia_nombre,
        {raw('pais')} AS pais_raw, {raw('canton')} AS canton_raw, {cleaned('clase')} AS clase_cleaned,
        {number('avaluo')} AS avaluo, {number('cilindraje')} AS cilindraje,
        {month_first('fecha_proceso')} AS fecha, {day_first('fecha_proceso')} AS fecha_day_first,
        {day_first('fecha_compra')} AS compra_day_first, {record_code()} AS record_code"""


def typed_subquery(table: str, delivery: int) -> str:
    """Build a subquery of a delivery's parsed rows, with `received_at` as a timezone-naive UTC timestamp."""
    return f"""(SELECT {delivery} AS delivery, row_ord, make_timestamp(epoch_us(received_at)) AS received_at,
        {typed_select_list()} FROM {table})"""


REGISTRATIONS = typed_subquery("registrations", 1)
UPDATES = typed_subquery("registration_updates", 2)
BOTH_DELIVERIES = f"(FROM {REGISTRATIONS} UNION ALL FROM {UPDATES})"
