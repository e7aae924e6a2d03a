import sys
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from rodante.functions import dates, numbers, text
from rodante.functions.written_dates import with_parsed_date
from rodante.operators.sizing import create_local_dataframe
from rodante.registry import readings
from rodante.session import session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield a helper asserting that an expression on the `value` column maps each input to its expected output."""

    def assert_expression(
        expression, expected: dict, data_type: str = "string"
    ) -> None:
        input_df = create_local_dataframe(
            spark, [(value,) for value in expected], f"value {data_type}"
        )
        actual = input_df.select(expression).toArrow().column(0).to_pylist()
        assert dict(zip(expected, actual)) == expected

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_expression


def test_null_tokens_match_exactly(check):
    near_misses = {token: token for token in ("na", " NA", "NULL ", "None", " ")}
    check(readings.raw("value"), {**dict.fromkeys(text.NULL_TOKENS), **near_misses})


def test_strip_matches_python(check):
    edges = ["", " ", "\n", "\xa0", "!", "~", "\x7f", "é", "\U0001f697"]
    samples = [
        f"{left}{middle}{right}"
        for left in edges
        for right in edges
        for middle in ("", "a\nb")
    ]
    samples += [f"{edge}a{edge}" for edge in map(chr, range(0x3100))]
    check(text.strip(col("value")), {sample: sample.strip() for sample in samples})


def test_clean_keeps_accents_and_inner_spaces(check):
    expected = {
        "\tespaña ": "ESPAÑA",
        "a  b": "A  B",
        "  ": "",
        "ß": "SS",
        "na": "NA",
        "NA": None,
    }
    check(readings.cleaned("value"), expected)


def test_clean_is_idempotent(spark):
    """The load-loss audits rely on idempotence to detect a failed lookup without a join."""
    letters = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).upper() != chr(code_point)
    ]
    cleaned = text.clean(col("value"))
    input_df = create_local_dataframe(
        spark, [(letter,) for letter in letters], "value string"
    )
    assert input_df.where(text.clean(cleaned) != cleaned).isEmpty()


def test_fingerprints_distinguish_nulls_empty_strings_and_field_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "null"),
        ('a","', ""),
        ("a", '","'),
    ]
    digests_df = create_local_dataframe(spark, pairs, "x string, y string").select(
        text.fingerprint("x", "y")
    )
    assert digests_df.distinct().count() == len(pairs)


def test_number_parsing(check):
    valid = {"1600": 1600, "\t1600 ": 1600, "1e3": 1000, "1000.5": 1000.5, "-5": -5}
    valid |= {".5": 0.5, "5.": 5, "+1E-1": 0.1}
    invalid = [
        "1,5",
        "1600cc",
        "1600d",
        "0x1p3",
        "1_000",
        "NaN",
        "inf",
        "",
        ".",
        "1e999",
        "1 0",
        "٣",
        None,
    ]
    check(numbers.to_number(col("value")), {**valid, **dict.fromkeys(invalid)})
    check(
        numbers.to_number(col("value")).cast("string"), {"-0": "0.0", "-1e-999": "0.0"}
    )


def test_integers_must_fit_64_bits(check):
    expected = {
        " -7\n": -7,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
    }
    check(numbers.to_integer(col("value")), expected)


def test_size_bands_include_their_upper_bound(check):
    expected = {
        None: "NO ESPECIFICADO",
        float("nan"): "NO ESPECIFICADO",
        -1.0: "PEQUEÑO (≤1000cc)",
        1000.0: "PEQUEÑO (≤1000cc)",
        1000.5: "MEDIANO (1001-2000cc)",
        3000.0: "GRANDE (2001-3000cc)",
        3000.1: "EXTRA GRANDE (>3000cc)",
    }
    check(readings.size_band("value"), expected, "double")


def test_provinces(check):
    unknown = dict.fromkeys(["9901", "1", "", "NA", "00", None], "NO IDENTIFICADA")
    check(
        readings.province("value"),
        {"1701": "PICHINCHA", " 02x": "BOLÍVAR", "24": "SANTA ELENA", **unknown},
    )


def test_record_codes(check):
    placeholders = dict.fromkeys(["0", "000", "S/N", "1 2", "-1", "", None])
    check(readings.record_code("value"), {" 0012 ": "0012", **placeholders})


@pytest.mark.parametrize("day_first", [False, True])
def test_date_parsing(check, day_first):
    ambiguous = date(2024, 3, 5) if day_first else date(2024, 5, 3)
    expected = {
        "05/03/24": ambiguous,
        " 5/3/2024\n": ambiguous,
        "13/03/24": date(2024, 3, 13),
        "03/13/24": None if day_first else date(2024, 3, 13),
        "29/02/24": date(2024, 2, 29),
        "01/01/99": date(2099, 1, 1),
        "1/1/0001": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        "2024-03-05 23:59:59": date(2024, 3, 5),
        "9999-12-31T00:00:00": date(9999, 12, 31),
    }
    invalid = ["31/02/24", "0/1/24", "1/1/0000", "0000-01-01"]
    invalid += ["1/1/024", "2024-3-5", "2024-03-05 24:00:00", "2024", None]
    check(
        dates.parse_date(col("value"), day_first),
        {**expected, **dict.fromkeys(invalid)},
    )


def test_days_and_minutes_are_utc(check):
    month_end = datetime(2024, 1, 31, 23, 59, 59, 999999, UTC)
    before_epoch = datetime(1969, 12, 31, 23, 5, 1, tzinfo=UTC)
    check(
        dates.utc_day(col("value")),
        {month_end: month_end.date(), before_epoch: before_epoch.date()},
        "timestamp",
    )
    check(dates.utc_month(col("value")), {month_end: date(2024, 1, 1)}, "timestamp")
    check(dates.utc_minute(col("value")), {month_end: 59, before_epoch: 5}, "timestamp")


def test_with_parsed_date_round_trips_strftime_output(spark):
    patterns = [
        "%d/%m/%y",
        "%d.%m.%Y",
        "%d-%m-%y",
        "%Y%m%d",
        "%d%m%Y",
        "%d%m%y",
        "%Y/%m/%d",
        "%Y-%m-%dT10:30:00Z",
        "%-d-%b-%Y",
        "%d%b%Y",
        "%B %-d, %Y",
        "%A, %d %B %Y",
        " %a %b %d %Y 9:05 PM",
        "%Y-%b-%d",
        "%Y%m%d103000",
    ]
    days = [
        date.fromordinal(date(2024, 1, 1).toordinal() + offset) for offset in range(366)
    ]
    input_df = create_local_dataframe(
        spark,
        [(day.strftime(p), day) for day in days for p in patterns],
        "text string, day date",
    )
    mismatches_df = with_parsed_date(input_df, "text", "found", "form").where(
        "NOT found <=> day"
    )
    assert mismatches_df.head(5) == []


def test_with_parsed_date_handles_free_form_and_invalid_input(spark):
    expected = {
        "5 de marzo del 2024": (date(2024, 3, 5), "month_name"),
        "miércoles, 4 Dic. 24": (date(2024, 12, 4), "month_name"),
        "1st of Sept 2024": (date(2024, 9, 1), "month_name"),
        "03/13/24": (date(2024, 3, 13), "numeric"),
    }
    invalid = [
        "por confirmar",
        "--",
        "31.02.24",
        "5-Foo-2024",
        "2024-13-40",
        "00/00/00",
        "2024",
        None,
    ]
    expected |= dict.fromkeys(invalid, (None, None))
    input_df = create_local_dataframe(
        spark, [(value,) for value in expected], "text string"
    )
    actual = with_parsed_date(input_df, "text", "day", "form").collect()
    assert {row.text: (row.day, row.form) for row in actual} == expected


def test_null_tokens_match_expected_list(check):
    tokens = [
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "n/a",
        "nan",
        "null",
    ]
    assert sorted(text.NULL_TOKENS) == sorted(tokens)
    check(
        readings.raw("value"),
        {**dict.fromkeys(tokens), "None": "None", "Null": "Null", "NA ": "NA "},
    )


def test_all_province_codes_map_to_names(check):
    names = [
        "NO IDENTIFICADA",
        "AZUAY",
        "BOLÍVAR",
        "CAÑAR",
        "CARCHI",
        "COTOPAXI",
        "CHIMBORAZO",
        "EL ORO",
        "ESMERALDAS",
        "GUAYAS",
        "IMBABURA",
        "LOJA",
        "LOS RÍOS",
        "MANABÍ",
        "MORONA SANTIAGO",
        "NAPO",
        "PASTAZA",
        "PICHINCHA",
        "TUNGURAHUA",
        "ZAMORA CHINCHIPE",
        "GALÁPAGOS",
        "SUCUMBÍOS",
        "ORELLANA",
        "SANTO DOMINGO",
        "SANTA ELENA",
        "NO IDENTIFICADA",
    ]
    check(
        readings.province("value"),
        {f"{code:02}001": name for code, name in enumerate(names)},
    )
