"""Lenient parser for manually entered and spreadsheet date formats."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    get,
    lit,
    lpad,
    regexp_replace,
    split,
    when,
)

from rodante.functions.codes import decode
from rodante.functions.text import clean

# Month names in English and Spanish, January first. Three-letter abbreviations are also accepted.
MONTH_NAMES = (
    ("JANUARY", "ENERO"),
    ("FEBRUARY", "FEBRERO"),
    ("MARCH", "MARZO"),
    ("APRIL", "ABRIL"),
    ("MAY", "MAYO"),
    ("JUNE", "JUNIO"),
    ("JULY", "JULIO"),
    ("AUGUST", "AGOSTO"),
    ("SEPTEMBER", "SEPTIEMBRE", "SETIEMBRE", "SEPT"),
    ("OCTOBER", "OCTUBRE"),
    ("NOVEMBER", "NOVIEMBRE"),
    ("DECEMBER", "DICIEMBRE"),
)
MONTH_NUMBERS = {
    spelling: number
    for number, names in enumerate(MONTH_NAMES, start=1)
    for name in names
    for spelling in (name, name[:3])
}

_WEEKDAY = (
    r"(?:(?:MON|TUES?|WED(?:NES)?|THU(?:RS)?|FRI|SAT(?:UR)?|SUN)(?:DAY)?"
    r"|LUNES|MARTES|MI[EÉ]RCOLES|JUEVES|VIERNES|S[AÁ]BADO|DOMINGO)[.,]*+ ++"
)
_TIME = (
    r"(?:T|,? ++)(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d++)?)?"
    r"(?: ?[AP]\.?M\.?)?(?: ?(?:Z|UTC|GMT|[+-]\d\d(?::?\d\d)?))?"
)
_DAY = r"(\d\d?+)(?:ST|ND|RD|TH|º|°)?"
_MONTH_NAME = r"([A-Z]{3,10}+)"
_SEPARATOR = r"(?: ++(?:DEL?|OF) ++|[-/., ]*+)"
_YEAR = r"(\d{4}|\d\d)"


class DateFormat(NamedTuple):
    """A date format's regex and the capture groups for its year, month and day."""

    name: str
    pattern: str
    year_month_day: str

    @property
    def whole_text(self) -> str:
        return rf"\A(?:{_WEEKDAY})?{self.pattern}(?:{_TIME})?\z"


DATE_FORMATS = (
    DateFormat("numeric", rf"(\d\d?)([-/. ])(\d\d?)\2{_YEAR}", "$4 $3 $1"),
    DateFormat(
        "year_first", r"(\d{4})([-/. ])(\d\d?|[A-Z]{3,10})\2(\d\d?)", "$1 $3 $4"
    ),
    DateFormat(
        "compact", r"((?:19|20)\d\d)(0[1-9]|1[0-2])(\d\d)(?:T?\d{6})?", "$1 $2 $3"
    ),
    DateFormat("compact", r"(\d\d)(\d\d)((?:19|20)?\d\d)", "$3 $2 $1"),
    DateFormat(
        "month_name", rf"{_DAY}{_SEPARATOR}{_MONTH_NAME}{_SEPARATOR}{_YEAR}", "$3 $2 $1"
    ),
    DateFormat(
        "month_name", rf"{_MONTH_NAME}{_SEPARATOR}{_DAY}[-/., ]++{_YEAR}", "$3 $1 $2"
    ),
)


def _date_from_parts(parts: Column, format_name: Column) -> Column:
    year = lpad(get(parts, 0), 4, "20")
    month = coalesce(
        decode(get(parts, 1), MONTH_NUMBERS), get(parts, 1).try_cast("int")
    )
    day = get(parts, 2).try_cast("int")
    is_month_first = (format_name == "numeric") & (month > 12)
    iso = when(is_month_first, format_string("%s-%d-%d", year, day, month)).otherwise(
        concat(year, lit("-"), month.cast("string"), lit("-"), day.cast("string"))
    )
    return when(year != "0000", iso).try_cast("date")


def with_parsed_date(
    df: DataFrame, text_col: str, date_col: str, format_col: str
) -> DataFrame:
    """Parse `text_col` into `date_col` and add the name of the matched format as `format_col`.

    Ambiguous dates are parsed day-first. Two-digit years map to 2000-2099. A leading weekday
    and a trailing time of day are ignored. Unrecognized formats and invalid dates produce null
    in both columns.
    """
    cleaned_text = col(format_col)
    normalized_text = coalesce(
        *[
            when(
                cleaned_text.rlike(date_format.whole_text),
                regexp_replace(
                    cleaned_text,
                    date_format.whole_text,
                    f"{date_format.year_month_day} {date_format.name}",
                ),
            )
            for date_format in DATE_FORMATS
        ]
    )
    parts = col(format_col)
    return (
        df.withColumn(format_col, clean(col(text_col)))
        .withColumn(format_col, split(normalized_text, " "))
        .withColumn(date_col, _date_from_parts(parts, get(parts, 3)))
        .withColumn(format_col, when(col(date_col).isNotNull(), get(parts, 3)))
    )
