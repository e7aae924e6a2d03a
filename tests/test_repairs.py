"""Test the lenient parsers, which have no SQL reference implementation, on strings formatted from known values."""

import random
from datetime import date

from rodante.quality.queries import free_form_date_parse
from rodante.quality.repairs import parse_free_form_dates, recover_numbers
from rodante.registry import sql
from tests.support import assert_rows_equal, registrations, run_sql


def test_recover_numbers_handles_separator_and_currency_formats(spark):
    rng, rows, expected = random.Random(8), [], []
    for amount in [rng.randrange(100_000, 10**11) / 100 for _ in range(30)]:
        us_text = f"{amount:,.2f}"
        eu_text = us_text.translate(str.maketrans(",.", ".,"))
        for text in (
            us_text,
            eu_text,
            eu_text.replace(".", ""),
            f"${amount}",
            f" {us_text} usd",
            f"{amount:_.2f}",
        ):
            rows.append({"avaluo": text})
            expected.append((len(rows), "avaluo", text, amount))
    assert_rows_equal(recover_numbers(registrations(spark, rows)), expected)


def test_recover_numbers_handles_units_litres_and_ambiguous_values(spark):
    cases = {
        "998cc": 998.0,
        "998 CC": 998.0,
        "1,6": 1600.0,
        "998,5": 998.5,
        "1,600": None,
        "1600d": None,
        " ": None,
    }
    rows = [{"cilindraje": text} for text in [*cases, "1600", "NA", None]]
    assert_rows_equal(
        recover_numbers(registrations(spark, rows)).select("raw_value", "recovered"),
        cases.items(),
    )


def test_parses_both_date_columns_for_every_row(spark, either_plan):
    rows = [{"fecha_proceso": "5-Mar-2024", "fecha_compra": None}] * 30 + [
        {"fecha_proceso": "--"}
    ]
    expected = [
        (n, "5-Mar-2024", date(2024, 3, 5), "month_name", None, None, None)
        for n in range(1, 31)
    ]
    expected.append(
        (31, "--", None, None, "2024-01-10", date(2024, 1, 10), "year_first")
    )
    assert_rows_equal(parse_free_form_dates(registrations(spark, rows)), expected)


def test_lenient_date_parser_returns_superset_of_strict_parser_results(
    spark, small_dir
):
    strict = run_sql(
        f"SELECT row_ord, fecha_day_first AS day FROM {sql.REGISTRATIONS} WHERE day NOTNULL",
        small_dir,
    )
    lenient = (
        free_form_date_parse(spark, small_dir)
        .select("row_ord", "fecha_proceso")
        .dropna()
        .collect()
    )
    assert {(row["row_ord"], row["day"]) for row in strict.to_pylist()} < set(
        map(tuple, lenient)
    )
