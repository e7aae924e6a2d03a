"""Regex patterns and column expressions for the CSV grammar shared by all exports.

A cell that starts with a quote is quoted: it may contain separators and line breaks, `""` is an escaped
quote, and nothing may follow its closing quote. Other quotes are literal. Outside a quoted cell,
LF, CR and CRLF each terminate a record, and a line of only spaces and tabs is not a record.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring_index,
    transform,
    when,
)

_INSIDE = '(?:[^"]++|"")*+'
_BORDER = "\x1f"


def _unquote(cell: Column) -> Column:
    inner = substr(cell, lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


@dataclass(frozen=True)
class CsvGrammar:
    separator: str

    def __post_init__(self):
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(f"{self.separator!r} cannot separate cells")

    @property
    def _between(self) -> str:
        return self.separator if self.separator.isalnum() else f"\\{self.separator}"

    @property
    def _cell(self) -> str:
        return rf'(?:"{_INSIDE}"|(?!")[^{self._between}\r\n]*+)'

    @property
    def record_pattern(self) -> str:
        """Regex matching each record, including malformed ones. Behaves identically in Python and Java."""
        cell_pattern = rf'(?:"{_INSIDE}"?+)?+[^{self._between}\r\n]*+'
        return rf"(?<![^\r\n])(?=[ \t]*+[^\r\n]){cell_pattern}(?:{self._between}{cell_pattern})*+"

    def is_one_record(self, line: Column, max_cells: int) -> Column:
        """Check whether a line on its own is blank or a single well-formed record of at most `max_cells` cells."""
        is_valid = line.rlike(
            rf"\A\n?+{self._cell}(?:{self._between}{self._cell}){{0,{max_cells - 1}}}+\r?+\z"
        )
        # Fast path: without quotes or line breaks, the only possible error is an extra separator, so skip the regex.
        is_plain = ~line.contains('"') & ~line.contains("\r") & ~line.contains("\n")
        within_limit = octet_length(
            substring_index(line, self.separator, max_cells)
        ) == octet_length(line)
        return when(is_plain, within_limit).otherwise(is_valid)

    def opens_cell(self, text: Column) -> Column:
        """Check whether text starting at a record boundary is well-formed so far and ends inside a quoted cell."""
        return text.rlike(rf'\A(?:{self._cell}[{self._between}\r\n])*+"{_INSIDE}\z')

    def closes_cell(self, text: Column) -> Column:
        """Check whether text starting inside a quoted cell is well-formed and leaves no quoted cell open."""
        return text.contains('"') & text.rlike(
            rf'\A{_INSIDE}"(?:[{self._between}\r\n]{self._cell})*+\z'
        )

    def inner_records(self, record: Column, cells: int) -> Column:
        """Count the lines embedded in a record's quoted cells that would parse as records with `cells` cells."""
        unquoted_cell = rf'[^{self._between}\r\n"]*+'
        line_pattern = rf"(?<=[\r\n]){unquoted_cell}(?:{self._between}{unquoted_cell}){{{cells - 1}}}(?=[\r\n])"
        return regexp_count(record, lit(line_pattern))

    def cells(self, record: Column, is_sound: bool = False) -> Column:
        """Split a record into unquoted cells, or return null if its quoting is malformed.

        Set `is_sound` to skip validation for records known to be well-formed.
        """
        cell_pattern = rf'("{_INSIDE}"|(?!")[^{self._between}]*+){self._between}'
        terminated = concat(record, lit(self.separator))
        regex_cells = transform(
            regexp_extract_all(terminated, lit(rf"\G{cell_pattern}"), 1), _unquote
        )
        # Fast path: if every cell is quoted and none contains a quote, boundaries can be found without a regex.
        boundary = lit(f'"{self.separator}"')
        padded = concat(lit(f'"{self.separator}'), record, lit(f'{self.separator}"'))
        delimited = replace(padded, boundary, lit(_BORDER))
        is_simple = ~record.contains(_BORDER) & ~delimited.contains('"')
        inner = substr(
            delimited.cast("binary"), lit(2), octet_length(delimited) - 2
        ).cast("string")
        fast_path = when(~record.contains('"'), split(record, self._between)).when(
            is_simple, split(inner, _BORDER)
        )
        return (
            fast_path.otherwise(regex_cells)
            if is_sound
            else fast_path.when(
                terminated.rlike(rf"\A(?:{cell_pattern})*+\z"), regex_cells
            )
        )
