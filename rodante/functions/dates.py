"""Date expressions that are independent of the session time zone and parser policy."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    get,
    lit,
    lpad,
    month,
    pmod,
    quarter,
    regexp_substr,
    substring,
    substring_index,
    trunc,
    unix_micros,
    weekday,
    when,
)

from rodante.functions.text import strip

SLASHED_DATE = r"\A\d\d?/\d\d?/(?!0000)\d\d(?:\d\d)?\z"
TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
ISO_DATE = rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:[ T]{TIME_OF_DAY})?\z"

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def parse_date(text: Column, day_first: bool = False) -> Column:
    """Parse an `a/b/yy`, `a/b/yyyy` or ISO date, dropping any time of day. Return null if invalid.

    Two-digit years map to 2000-2099. By default `a` is the month if it can be one, and the day
    otherwise; with `day_first` it is always the day. The parts are put in ISO order and cast
    once, because trying formats in sequence incurs an exception for every failed parse.
    """
    text = strip(text)
    first = substring_index(text, "/", 1)
    second = substring_index(substring_index(text, "/", 2), "/", -1)
    year = lpad(substring_index(text, "/", -1), 4, "20")
    reordered = concat_ws("-", year, second, first)
    if not day_first:
        can_be_month = lpad(first, 2, "0") <= "12"
        reordered = when(can_be_month, concat_ws("-", year, first, second)).otherwise(
            reordered
        )
    return (
        when(text.rlike(SLASHED_DATE), reordered)
        .when(text.rlike(ISO_DATE), substring(text, 1, 10))
        .try_cast("date")
    )


def parse_datetime(text: Column, day_first: bool = False) -> Column:
    """Parse like `parse_date`, but return a `timestamp_ntz` that preserves the time of day."""
    time_of_day = coalesce(regexp_substr(text, lit(TIME_OF_DAY)), lit("00:00:00"))
    iso = concat(parse_date(text, day_first).cast("string"), lit(" "), time_of_day)
    return iso.try_cast("timestamp_ntz")


def periods_since_epoch(timestamp: Column, period_micros: int) -> Column:
    """Return the number of whole periods from the Unix epoch to `timestamp`, using integer arithmetic."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        periods_since_epoch(timestamp, MICROS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_minute(timestamp: Column) -> Column:
    """Return the minute of the UTC hour, 0 to 59."""
    return pmod(periods_since_epoch(timestamp, MICROS_PER_MINUTE), lit(60))


def date_parts(date: Column) -> list[Column]:
    """Extract year, month and day as `anio`, `mes` and `dia`."""
    return [
        F.year(date).alias("anio"),
        month(date).alias("mes"),
        dayofmonth(date).alias("dia"),
    ]


def quarter_label(date: Column) -> Column:
    """Return the quarter label, `Q1` to `Q4`."""
    return concat(lit("Q"), quarter(date).cast("string"))


def day_name(date: Column) -> Column:
    """Return the full English name of the weekday."""
    return get(lit(DAY_NAMES), weekday(date))


def is_weekend(date: Column) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday(date) >= 5


def calendar_attributes(date: Column) -> list[Column]:
    """Return all time dimension attributes for a date."""
    return [
        *date_parts(date),
        quarter_label(date).alias("trimestre"),
        day_name(date).alias("dia_semana"),
        is_weekend(date).alias("es_fin_semana"),
    ]
