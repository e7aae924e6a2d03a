"""DuckDB reference SQL that defines the expected results of the ingest queries in tests."""

from rodante.ingest.code_lists import CODE_LISTS
from rodante.registry.fields import EXPORT_LAYOUT, FIELDS, REQUIRED_FIELDS
from rodante.registry.sql import (
    ASCII_SPACE,
    REGISTRATIONS,
    UPDATES,
    cleaned,
    number,
    raw,
)


def _cells(line_expr: str) -> str:
    cell_pattern = """replace('("([^"]|"")*"|[^"@][^@]*|)@', '@', separator)"""
    return f"""CASE WHEN regexp_full_match({line_expr} || separator, '(' || {cell_pattern} || ')*') THEN [
        CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all({line_expr} || separator, {cell_pattern}, 1)] END"""


_FIELD_OF_HEADER = " ".join(
    f"WHEN '{header}' THEN '{name}'"
    for header, name in EXPORT_LAYOUT.field_by_header.items()
)
_FIELD_VALUES = ", ".join(
    raw(f"cells[list_position(named, '{name}')]") + f" AS {name}" for name in FIELDS
)

DELIVERY = f"""
first_lines AS (
    SELECT file_name, line_id AS header_id, coalesce(starts_with(line_text, chr(65279)), false) AS has_bom,
        CASE WHEN has_bom THEN line_text[2:] ELSE line_text END AS header_text,
        CASE WHEN contains(line_text, ';') THEN ';' ELSE ',' END AS separator
    FROM export_lines QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name)
), named_files AS (
    SELECT *, [CASE title {_FIELD_OF_HEADER} ELSE '?' END
        FOR title IN coalesce(CASE WHEN header_text <> '' THEN {_cells('header_text')} END, [])] AS named
    FROM first_lines
), files AS (
    SELECT *, [needed FOR needed IN {sorted(REQUIRED_FIELDS)} IF NOT list_contains(named, needed)] AS missing,
        list_has_all(named, {sorted(REQUIRED_FIELDS)}) AS usable
    FROM named_files
), split_lines AS (
    SELECT *, {_cells('line_text')} AS cells FROM export_lines JOIN files USING (file_name) WHERE line_id > header_id
), later_lines AS (
    SELECT *, CASE WHEN coalesce(line_text, '') = '' THEN 'blank' WHEN NOT usable THEN 'unusable_file'
        WHEN cells IS NULL THEN 'broken_quote' WHEN len(cells) > len(named) THEN 'too_many_cells'
        ELSE 'record' END AS status
    FROM split_lines
), records AS (
    SELECT line_id, file_name, {_FIELD_VALUES} FROM later_lines WHERE status = 'record'
)"""

CSV_INGEST = f"WITH {DELIVERY} FROM records"

CSV_HEADER_CHECK = f"""
WITH {DELIVERY}
SELECT file_name, has_bom, separator, len(named)::INT AS header_cells,
    len([title FOR title IN named IF title = '?'])::INT AS unknown_cells,
    coalesce(array_to_string(missing, ','), '') AS missing_required, usable,
    (SELECT count(*) FROM later_lines l WHERE l.file_name = f.file_name AND status <> 'blank') AS data_lines
FROM files f
"""

CSV_BAD_LINE_QUARANTINE = f"""
WITH {DELIVERY}
SELECT line_id, file_name, status AS reason, line_text FROM later_lines WHERE status NOT IN ('blank', 'record')
"""

CSV_INFER_SCHEMA = f"""
WITH {DELIVERY}, named_fields AS (
    SELECT DISTINCT file_name, unnest(named) AS field_name FROM files WHERE usable
), field_values AS (
    SELECT n.file_name, field_name, line_id, {raw('cells[list_position(named, field_name)]')} AS v
    FROM named_fields n LEFT JOIN later_lines l ON l.file_name = n.file_name AND status = 'record'
    WHERE field_name <> '?'
)
SELECT file_name, field_name,
    CASE WHEN count(line_id) = 0 THEN 'string'
        WHEN count(TRY_CAST(regexp_extract(v, '^{ASCII_SPACE}*([+-]?[0-9]+){ASCII_SPACE}*$', 1) AS BIGINT))
            = count(*) THEN 'bigint'
        WHEN count({number('v')}) = count(v) THEN 'double' ELSE 'string' END AS inferred_type,
    count(line_id) - count(v) AS null_count,
    count(*) FILTER (regexp_matches(v, '^0[0-9]')) AS leading_zero_count
FROM field_values GROUP BY 1, 2
"""

CSV_NULL_TOKENS = f"SELECT row_ord, {', '.join(f'{raw(name)} AS {name}' for name in FIELDS)} FROM registrations"

_LISTED = " UNION ALL ".join(
    f"""SELECT '{code_list.name}' AS list_name, '{code_list.field}' AS field_name, {cleaned(code_list.code_column)} AS code,
        {raw(code_list.description_column)} AS description, rec_no FROM {code_list.sheet}"""
    for code_list in CODE_LISTS
)
LISTED_CODES = f"(FROM ({_LISTED}) WHERE code <> '' AND (list_name, code) <> ('servicio', 'CLAVE'))"

CODE_LIST_LOAD = f"""
SELECT list_name, code, first(description ORDER BY rec_no) AS description, count(*) AS times_listed
FROM {LISTED_CODES} GROUP BY 1, 2
"""

TABLE_OVERWRITE = "SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM registrations"

TABLE_WRITE_MODES = f"""
WITH r AS (SELECT avaluo FROM {REGISTRATIONS}), u AS (SELECT avaluo FROM {UPDATES}), b AS (FROM r UNION ALL FROM u)
SELECT 1 AS step_no, 'if_empty' AS write_mode, true AS accepted, count(*) AS row_count, sum(avaluo) AS avaluo_sum
FROM u
UNION ALL SELECT 2, 'replace', true, count(*), sum(avaluo) FROM r
UNION ALL SELECT 3, 'append', true, count(*), sum(avaluo) FROM b
UNION ALL SELECT 4, 'if_empty', count(*) = 0, count(*), sum(avaluo) FROM b
"""
