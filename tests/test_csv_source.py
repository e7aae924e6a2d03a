"""Test the CSV reader against a sequential reference parser. All malformed input is synthetic test data."""

import bz2
import csv
import gzip
import io
import random
from itertools import product

import pytest
from pyspark.sql.functions import lit, spark_partition_id, transform

from rodante.errors import DamagedSourceError
from rodante.session import map_concurrently, session_settings
from rodante.sources import csv_grammar, ordered_csv
from rodante.sources.csv_grammar import CsvGrammar
from rodante.sources.ordered_csv import CsvFiles, number_records
from tests.support import assert_rows_equal, get_formatted_plan, shuffled_columns

MANY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "200",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "200",
}
VALID_LINES = [f"{i},b,c\n" for i in range(100)]


def reference_parse_csv(text: str) -> list[list[str]] | int:
    """Return the records after the header, or the record number of the first malformed record."""
    records = []
    try:
        for fields in csv.reader(io.StringIO(text, newline=""), strict=True):
            if records and len(fields) > len(records[0]):
                return len(records)
            if len(fields) > 1 or "".join(fields).strip(" \t"):
                records.append(fields)
    except csv.Error:
        return len(records)
    return records[1:]


def outcome(spark, path, **options) -> list[list[str]] | int:
    try:
        return [
            row.cells
            for row in sorted(CsvFiles(spark, str(path), **options).records().collect())
        ]
    except DamagedSourceError as error:
        return error.record_no


def random_export(rng: random.Random) -> str:
    fields = [
        "a",
        "añ b",
        'ARO 17"',
        '"q,""r"',
        '"\n"',
        '"x\r\ny"',
        '"\r"',
        '"1\n2,3\n\n4"',
        '",\n,"',
        '""""',
        "",
    ]
    records = [
        ",".join(["k", *rng.choices(fields, k=rng.randint(0, 2))]) for _ in range(40)
    ]
    for _ in range(rng.choice([0, 0, 1, 3])):
        records[rng.randrange(40)] = rng.choice(
            ['k,"open', 'k,"a"b', "k,1,2,3", 'k,"\n"x']
        )
    return "".join(
        record + rng.choice(["\n", "\r\n", "\r", "\n\n"])
        for record in ["x,y,z", *records]
    )


@pytest.mark.parametrize(
    "splits", [{}, MANY_SPLITS_CONF], ids=["one_split", "many_splits"]
)
def test_matches_reference_parser_regardless_of_input_splits(spark, tmp_path, splits):
    rng = random.Random(11)
    texts = [
        "".join(["x,y,z\n", VALID_LINES[0], '1,"open,c\n', *VALID_LINES[2:]]),
        "".join(
            [
                "x,y,z\n",
                VALID_LINES[0],
                '1,"open,c\n',
                *VALID_LINES[2:],
                '100,ARO 17",c,d\n',
            ]
        ),
        "x,y,z\r\n1,b,c\n2,b,c\r\n3,b,c\r4,b,c",
        "\n\r\nx,y,z\n1,b,c\n2,b,c\n",
        "x,y,z\n \t\n1,b,c\n  \n2\n,,\n",
        'x,"y\nover two lines",z\r1,b,c\n',
        'x,y,z\n1,b,"cut off',
        "x,y,z",
        *(random_export(rng) for _ in range(16)),
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    with session_settings(spark, splits):
        results = map_concurrently(
            spark, lambda i: outcome(spark, tmp_path / f"{i}.csv"), range(len(texts))
        )
    for text, result in zip(texts, results):
        assert result == reference_parse_csv(text), text


@pytest.mark.parametrize(
    "line_end, quoting",
    [("\n", csv.QUOTE_MINIMAL), ("\r\n", csv.QUOTE_ALL), ("\r", csv.QUOTE_MINIMAL)],
)
def test_reads_large_multiline_csv_in_parallel(
    spark, either_plan, tmp_path, line_end, quoting
):
    rng = random.Random(7)
    rows = [
        ["".join(rng.choices(['"', ",", "\n", "\r\n", "añ "], k=k)) for k in (1, 4, 9)]
        for _ in range(300)
    ]
    rows[150][1] = "a cell that spans whole splits\n" * 200
    for name, file_rows in (("1.csv", rows[:250]), ("2.csv", rows[250:])):
        with open(tmp_path / name, "w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file, lineterminator=line_end, quoting=quoting).writerows(
                [["x", "y.1", "z"], *file_rows]
            )
            file.write(f'{line_end}ARO 17",short{line_end}')
    stray_quote_row = ['ARO 17"', "short", None]

    with session_settings(
        spark, {**MANY_SPLITS_CONF, "spark.sql.files.maxPartitionBytes": "2000"}
    ):
        records = CsvFiles(spark, str(tmp_path)).columns("at", x=0, y=1, z=2)
    actual = records.withColumn("task", spark_partition_id()).collect()
    assert [list(row[1:4]) for row in sorted(actual)] == [
        *rows[:250],
        stray_quote_row,
        *rows[250:],
        stray_quote_row,
    ]
    assert len({row.task for row in actual}) > 1


def test_allows_mixed_quoting_line_endings_and_compression_but_rejects_header_mismatch(
    spark, tmp_path
):
    (tmp_path / "1 ñ.csv").write_bytes(b"x|y\n1|a\n")
    (tmp_path / "2.csv.gz").write_bytes(gzip.compress(b'"x"|"y"\r2|"b\nb"\r'))
    (tmp_path / "3.csv.bz2").write_bytes(bz2.compress(b"x|y\r\n3|c"))
    (tmp_path / "4.csv").write_bytes(b"\n")
    assert outcome(spark, tmp_path, separator="|") == [
        ["1", "a"],
        ["2", "b\nb"],
        ["3", "c"],
    ]
    (tmp_path / "5.csv").write_bytes(b"y|x\n")
    with pytest.raises(
        DamagedSourceError, match="different header in record 0 of .*5.csv"
    ):
        CsvFiles(spark, str(tmp_path), separator="|")


def test_quoted_field_cannot_span_files_or_exceed_line_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ordered_csv, "MOST_LINES", 20)
    (tmp_path / "1.csv").write_text('x,y,z\n1\n"' + "line\n" * 19 + '"\n')
    (tmp_path / "2.csv").write_text('x,y,z\n1\n2\n"open\n')
    (tmp_path / "3.csv").write_text('x,y,z\nclosed"\n"' + "line\n" * 20 + '"\n')
    assert len(outcome(spark, tmp_path / "1.csv")) == 2
    assert outcome(spark, tmp_path) == 3 and outcome(spark, tmp_path / "3.csv") == 2


def test_stray_quotes_do_not_silently_merge_records(spark, tmp_path, caplog):
    caplog.set_level("INFO", "rodante")
    (tmp_path / "far.csv").write_text(
        "".join(
            [
                "x,y,z\n",
                VALID_LINES[0],
                '1,"open,c\n',
                *VALID_LINES[2:],
                '100,ARO 17",c\n',
            ]
        )
    )
    with pytest.raises(DamagedSourceError, match="swallowed records in record 2"):
        CsvFiles(spark, str(tmp_path / "far.csv")).records()
    (tmp_path / "near.csv").write_text(
        'x,y,z\n1,"a cell\nof,three,lines\nwith commas",c\n'
    )
    assert (
        len(outcome(spark, tmp_path / "near.csv")) == 1
        and "span lines, the longest 3" in caplog.text
    )


def test_fully_quoted_records_skip_per_field_unquoting(spark, monkeypatch):
    monkeypatch.setattr(
        csv_grammar, "_unquote", lambda field: lit("unquoted one by one")
    )
    rows = [
        list(fields)
        for width in (1, 2, 3)
        for fields in product(["", ",", "ñ\n", ",,a"], repeat=width)
    ]
    texts = [",".join(f'"{field}"' for field in fields) for fields in rows]
    parsed = transform(
        lit([*texts, '"a"",""b"', '"\x1f"', '"', '"a",b"']),
        lambda text: CsvGrammar(",").cells(text),
    )
    slow_path = ["unquoted one by one"]
    assert spark.range(1).select(parsed).first()[0] == [
        *rows,
        slow_path,
        slow_path,
        None,
        slow_path * 2,
    ]


@pytest.mark.parametrize("odd_end", ["\n\n", "\r"])
def test_numbers_records_without_shuffling_data_columns(spark, tmp_path, odd_end):
    suffixes = [*[",b\n"] * 7, ',"two\nlines"\n', odd_end]
    for name, numbers in (("1.csv", range(1, 1400)), ("2.csv", range(1400, 1500))):
        (tmp_path / name).write_bytes(
            "".join(["x,y\n", *(f"{n}{suffixes[n % 9]}" for n in numbers)]).encode()
        )
    numbered = number_records(
        CsvFiles(spark, str(tmp_path)).columns("at", x=0), "at", "number"
    )
    assert_rows_equal(
        numbered.select("x", "number"),
        [(str(number), number) for number in range(1, 1500)],
    )
    assert "x" not in shuffled_columns(get_formatted_plan(numbered))


def test_validates_unquoted_lines_without_regex(spark, monkeypatch):
    monkeypatch.setattr(CsvGrammar, "_cell", "(?!)")
    lines = [
        "".join(chars) for length in range(5) for chars in product("ñ, ", repeat=length)
    ]
    is_valid = transform(
        lit(lines), lambda line: CsvGrammar(",").is_one_record(line, 3)
    )
    assert spark.range(1).select(is_valid).first()[0] == [
        line.count(",") < 3 for line in lines
    ]
