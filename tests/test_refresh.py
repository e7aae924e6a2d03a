"""Test the daily refresh end to end, from CSV files on disk to the published star schema."""

from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from rodante.catalog import jobs
from rodante.cli import main
from rodante.errors import (
    DamagedSourceError,
    MissingColumnsError,
    NothingStoredError,
    TargetBusyError,
)
from rodante.ingest.exports import read_export
from rodante.operators.sizing import measure
from rodante.plans import refresh, star
from rodante.plans.refresh import Source, read_published_star, refresh_star
from rodante.plans.star import FACT, Mode
from rodante.quality.star_checks import check_integrity, compare_stars
from rodante.registry import tables
from rodante.sources.lease import exclusive_lease
from rodante.sources.ordered_csv import CsvFiles
from tests.support import assert_rows_equal, get_formatted_plan, registrations

# Synthetic export. Row 3 has a lowercase country, row 4 a whitespace-padded canton, and row 6 no valid date.
EXPORT = """\
CATEGORÍA,MARCA,MODELO,PAÍS,AÑO MODELO,CLASE,SUB CLASE,TIPO,AVALÚO,FECHA PROCESO,CILINDRAJE,\
TIPO COMBUSTIBLE,CANTÓN
1,KIRA,RIO,MEXICO,2024,AUTO,SEDAN,LIVIANO,18000,2024-03-29,1000,GASOLINA,1701
2," kira\n",rio,MEXICO,2024,AUTO,SEDAN,LIVIANO,18500.50,2024-03-30,1000.5,"gasolina ",0901
3,KIRA,RIO,mexico,2024,AUTO,SEDAN,LIVIANO,18000,31/03/24,2000,GASOLINA,0901
4,OSO,GH,JAPON,2023,CAMION,CAMION,PESADO,90000,04/01/24,3001,DIESEL," 1701"
5,VOLT,NA,CHINA,2025,JEEP,JEEP,LIVIANO,s/d,2024-02-29,n.d.,ELECTRICO,
6,OSO,GH,JAPON,2023,CAMION,CAMION,PESADO,85000,sin fecha,3000,DIESEL,31905
2," kira\n",rio,MEXICO,2024,AUTO,SEDAN,LIVIANO,18500.50,2024-03-30,1000.5,"gasolina ",0901
8,VOLT,E2,CHINA,2025,JEEP,JEEP,LIVIANO,30000,2024-12-31,0,ELECTRICO,X1
"""
HEADER, *_, LAST_LINE = EXPORT.splitlines(keepends=True)

EXPECTED = {
    "DIM_VEHICULO": [
        (1, "KIRA", "RIO", "MEXICO", "2024", "AUTO", "SEDAN", "LIVIANO"),
        (2, "OSO", "GH", "JAPON", "2023", "CAMION", "CAMION", "PESADO"),
        (3, "VOLT", None, "CHINA", "2025", "JEEP", "JEEP", "LIVIANO"),
        (4, "VOLT", "E2", "CHINA", "2025", "JEEP", "JEEP", "LIVIANO"),
    ],
    "DIM_TECNOLOGIA": [
        (1, "GASOLINA", 1000.0, "PEQUEÑO (≤1000cc)"),
        (2, "GASOLINA", 1000.5, "MEDIANO (1001-2000cc)"),
        (3, "GASOLINA", 2000.0, "MEDIANO (1001-2000cc)"),
        (4, "DIESEL", 3001.0, "EXTRA GRANDE (>3000cc)"),
        (5, "ELECTRICO", None, "NO ESPECIFICADO"),
        (6, "DIESEL", 3000.0, "GRANDE (2001-3000cc)"),
        (7, "ELECTRICO", 0.0, "PEQUEÑO (≤1000cc)"),
    ],
    "DIM_UBICACION": [
        (1, "1701", "17", "PICHINCHA"),
        (2, "0901", "09", "GUAYAS"),
        (3, "1701", "17", "PICHINCHA"),
        (4, None, None, "NO IDENTIFICADA"),
        (5, "31905", "31", "NO IDENTIFICADA"),
        (6, "X1", "X1", "NO IDENTIFICADA"),
    ],
    "DIM_TIEMPO": [
        (1, date(2024, 3, 29), 2024, 3, 29, "Q1", "Friday", False),
        (2, date(2024, 3, 30), 2024, 3, 30, "Q1", "Saturday", True),
        (3, date(2024, 3, 31), 2024, 3, 31, "Q1", "Sunday", True),
        (4, date(2024, 4, 1), 2024, 4, 1, "Q2", "Monday", False),
        (5, date(2024, 2, 29), 2024, 2, 29, "Q1", "Thursday", False),
        (6, date(2024, 12, 31), 2024, 12, 31, "Q4", "Tuesday", False),
    ],
    FACT: [
        ("1", 1, 1, 1, 1, 18000.0, 1000.0),
        ("1", 1, 1, 3, 1, 18000.0, 1000.0),
        ("2", 1, 2, 2, 2, 18500.5, 1000.5),
        ("2", 1, 2, 2, 2, 18500.5, 1000.5),
        ("5", 3, 5, 4, 5, None, None),
        ("8", 4, 7, 6, 6, 30000.0, 0.0),
    ],
}


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(EXPORT)
    return path


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "star")


@pytest.fixture
def writes(monkeypatch):
    """Record the table writes that refreshes attempt. Each table name added to `failures` fails one attempt."""
    original_write = refresh.replace_table

    def mock_write(df, location):
        name = location.rpartition("/")[2]
        mock_write.attempts.append(name)
        if name in mock_write.failures:
            mock_write.failures.remove(name)
            raise OSError("a failure made up for the test")
        return original_write(df, location)

    mock_write.attempts, mock_write.failures = [], []
    monkeypatch.setattr(refresh, "replace_table", mock_write)
    return mock_write


def assert_expected_star(spark, target):
    for name, table in read_published_star(spark, target).items():
        assert_rows_equal(table.frame, EXPECTED[name])


def test_refresh_builds_expected_star_and_replaces_previous_versions(
    spark, export, target, caplog
):
    for text in (EXPORT + LAST_LINE.replace("8", "9"), HEADER, EXPORT):
        export.write_text(text)
        report = dict(
            refresh_star(
                spark, str(export), target, brand_list=f"{export}.absent"
            ).collect()
        )
        assert text != HEADER or set(report.values()) == {0}
    assert report == {
        "SOURCE": 8,
        **{name: len(rows) for name, rows in EXPECTED.items()},
    }
    assert_expected_star(spark, target)
    assert "is absent" in caplog.text


def test_unreadable_brand_list_does_not_fail_refresh(spark, export, target, caplog):
    refresh_star(spark, str(export), target, brand_list=str(export))
    assert_expected_star(spark, target)
    assert "is unreadable" in caplog.text


def test_conformed_mode_gives_one_fact_per_dated_row(spark, export, target):
    report = dict(refresh_star(spark, str(export), target, "conformed").collect())
    assert (report["DIM_UBICACION"], report[FACT]) == (5, 7)


def test_dates_can_be_parsed_day_first_and_queried_through_views(spark, export, target):
    for flags, expected_date in (
        ([], date(2024, 4, 1)),
        (["--day-first"], date(2024, 1, 4)),
    ):
        assert main(["refresh", str(export), target, "--views", "fleet", *flags]) == 0
        assert (
            spark.sql("SELECT fecha FROM fleet.dim_tiempo WHERE tiempo_key = 4")
            .first()
            .fecha
            == expected_date
        )


@pytest.mark.parametrize(
    "damage, fault",
    [
        ("extra,", "too_many_cells"),
        ('"', "unclosed_quote"),
        ('"8"', "text_after_quote"),
    ],
)
def test_malformed_export_is_rejected_and_published_star_is_unchanged(
    spark, export, target, damage, fault
):
    refresh_star(spark, str(export), target)
    # Inject a synthetic malformed record.
    export.write_text(EXPORT + damage + LAST_LINE * 100)
    with pytest.raises(
        DamagedSourceError,
        match=f"{fault.replace('_', ' ')} in record 9 of .*export.csv",
    ):
        refresh_star(spark, str(export), target)
    assert main(["refresh", str(export), target]) == 1
    assert_expected_star(spark, target)


def test_view_join_is_consistent_after_every_catalog_statement(
    spark, export, target, monkeypatch
):
    query = "SELECT DISTINCT marca, avaluo FROM shop.fact_matriculaciones JOIN shop.dim_vehiculo USING (vehiculo_key)"
    refresh_star(spark, str(export), target, views="shop")
    expected = spark.sql(query).toArrow()
    run_sql = spark.sql
    statements = []

    def run_and_verify(statement, *args):
        statements.append(run_sql(statement, *args))
        assert_rows_equal(run_sql(query), expected)

    monkeypatch.setattr(spark, "sql", run_and_verify)
    export.write_text(EXPORT.replace(HEADER, HEADER + LAST_LINE))
    refresh_star(spark, str(export), target)
    vehicle_df = run_sql("SELECT marca FROM shop.dim_vehiculo WHERE vehiculo_key = 1")
    assert (
        statements
        and vehicle_df.first().marca == "VOLT"
        and get_formatted_plan(vehicle_df).count("ReadSchema") == 1
    )


def test_mixed_file_refresh_resumes_and_publishes_rejects_with_star(
    spark, tmp_path, target, writes
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_refresh() -> None:
        writes.attempts.clear()
        refresh.refresh_from_delivery(Source.mixed_files(spark, str(input_dir)), target)

    def count_published_rows() -> list[int]:
        star_tables = read_published_star(spark, target, also=["REJECTED_LINES"])
        return [star_tables[name].frame.count() for name in (FACT, "REJECTED_LINES")]

    (input_dir / "1.csv").write_text(HEADER + LAST_LINE)
    run_refresh()
    for name in ("2.csv", "3.csv"):
        (input_dir / name).write_text(f'{HEADER}{LAST_LINE}"left open\n')
        writes.failures += [FACT, FACT]
        with pytest.raises(OSError):
            run_refresh()
        assert "DIM_TIEMPO" in writes.attempts and count_published_rows() == [1, 0]
    run_refresh()
    assert writes.attempts == [FACT] and count_published_rows() == [3, 2]


def test_import_converts_export_to_job_data_directory(spark, export, tmp_path):
    data_dir = str(tmp_path / "data")
    assert (
        main(["import", str(tmp_path / "absent.csv"), data_dir]) == 1
        and not (tmp_path / "data").exists()
    )
    assert main(["import", str(export), data_dir]) == 0
    assert_rows_equal(
        tables.registrations(spark, data_dir).select("row_ord", "categoria"),
        enumerate("12345628", start=1),
    )
    assert_rows_equal(
        jobs()["fact_rejects"](spark, data_dir).select("row_ord"), [(3,), (4,), (6,)]
    )
    totals_df = jobs()["registration_cube"](spark, data_dir).where("grouping_mask = 15")
    assert_rows_equal(totals_df.select("row_count", "avaluo_sum"), [(7, 193001.0)])
    for name in (
        "daily_intake_forecast",
        "model_launch_cohorts",
        "approx_dimension_sizes",
        "registration_upsert",
    ):
        with pytest.raises(
            MissingColumnsError,
            match="received_at; this job goes by the time of receipt",
        ):
            jobs()[name](spark, data_dir)


def test_stars_are_compared_by_content_ignoring_surrogate_keys(
    spark, export, tmp_path, target
):
    new_target = str(tmp_path / "other")
    export.write_text(EXPORT + LAST_LINE)
    refresh_star(spark, str(export), target)
    export.write_text(EXPORT.replace(HEADER, HEADER + LAST_LINE))
    refresh_star(spark, str(export), new_target)
    assert main(["compare", target, new_target]) == 0
    export.write_text(EXPORT)
    refresh_star(spark, str(export), new_target)
    assert_rows_equal(
        compare_stars(spark, target, new_target).select(
            "modelo", "old_rows", "new_rows"
        ),
        [("E2", 2, 1)],
    )


def test_task_retries_do_not_affect_tables_or_row_counts(
    spark, either_plan, export, target
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    df = Source.csv(spark, str(export)).rows
    star_tables = star.load_star(df.mapInArrow(fail_first_attempt, df.schema), target)
    for name, table in star_tables.items():
        assert table.row_count == len(EXPECTED[name])
        assert_rows_equal(table.frame, EXPECTED[name])


def test_missing_source_or_column_fails_before_any_write(
    spark, export, tmp_path, target
):
    with pytest.raises(AnalysisException):
        refresh_star(spark, str(tmp_path / "absent.csv"), target)
    export.write_text(EXPORT.replace("AVALÚO", "VALOR"))
    with pytest.raises(MissingColumnsError, match="avaluo"):
        refresh_star(spark, str(export), target)
    with pytest.raises(MissingColumnsError, match="canton"):
        star.load_dimension(
            registrations(spark, [{}]).drop("canton"), star.UBICACION, target
        )
    assert not (tmp_path / "star").exists()


def test_columns_are_resolved_by_header_name(spark, export):
    headers = HEADER.strip().replace("PAÍS", "PAIS").split(",")[::-1]
    lines = [
        [*headers, "NOTA. `X`", "MARCA", "PAÍS"],
        [*map(str.lower, headers), "n", "later", "later"],
    ]
    export.write_bytes(
        "".join(";".join(line) + "\r\n" for line in lines).encode("utf-8-sig")
    )
    row = read_export(CsvFiles(spark, str(export), separator=";")).first()
    assert (row.marca, row.pais, row.canton, row.color_1) == (
        "marca",
        "pais",
        "cantón",
        None,
    )


def test_only_one_refresh_runs_per_target(spark, export, target):
    with exclusive_lease(spark, target), pytest.raises(TargetBusyError):
        refresh_star(spark, str(export), target)


def test_failed_table_write_is_retried_once(spark, export, target, writes):
    writes.failures += ["DIM_TIEMPO", FACT]
    refresh_star(spark, str(export), target)
    assert_expected_star(spark, target)


def test_restart_builds_only_fact_table_and_publishes_atomically(
    spark, export, tmp_path, target, writes
):
    previous_export = tmp_path / "earlier.csv"
    previous_export.write_text(HEADER + LAST_LINE)
    refresh_star(spark, str(previous_export), target)

    writes.failures += [FACT, FACT]
    with pytest.raises(OSError):
        refresh_star(spark, str(export), target)
    assert [
        table.frame.count() for table in read_published_star(spark, target).values()
    ] == [1] * 5

    writes.attempts.clear()
    refresh_star(spark, str(export), target)
    assert writes.attempts == [FACT]
    assert_expected_star(spark, target)


def test_restart_rebuilds_all_tables_when_source_changes(spark, export, target):
    export.write_text(EXPORT.replace("OSO", "ASA"))
    refresh_star(spark, str(export), target, stop_after_dimensions=True)
    with pytest.raises(NothingStoredError):
        read_published_star(spark, target)
    export.write_text(EXPORT)
    refresh_star(spark, str(export), target)
    assert_expected_star(spark, target)


def test_build_fact_avoids_shuffle_and_prunes_columns(spark, small_dir, target):
    df = tables.registrations(spark, small_dir)
    star.load_dimensions(df, target)
    plan = get_formatted_plan(
        star.build_fact(star.stage(df), star.read_dimensions(spark, target), Mode.RAW)
    )
    assert (
        "hashpartitioning" not in plan
        and "SinglePartition" not in plan
        and "color_1" not in plan
    )


def test_integrity_check_detects_violations(spark, export, target):
    refresh_star(spark, str(export), target)
    corrupted_star = dict(read_published_star(spark, target))
    corrupted_star["DIM_VEHICULO"] = measure(
        corrupted_star["DIM_VEHICULO"].frame.where("vehiculo_key > 1")
    )
    expected = [
        ("DIM_VEHICULO", 3, 4, 0, 1, 4),
        ("DIM_TECNOLOGIA", 7, 7, 0, 3, 0),
        ("DIM_UBICACION", 6, 6, 1, 1, 0),
        ("DIM_TIEMPO", 6, 6, 0, 2, 0),
    ]
    assert_rows_equal(check_integrity(corrupted_star), expected)


def test_cli_refreshes_checks_and_exports_from_mixed_files(spark, tmp_path, target):
    header, *lines = EXPORT.replace('\n"', '"').splitlines(keepends=True)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "1.csv").write_text("".join([header, *lines[:3], '"left open\n']))
    (input_dir / "2.csv").write_text(
        "".join([header, *lines[3:]]).replace(",", ";"), encoding="utf-8-sig"
    )
    (input_dir / "3.csv").write_text("MARCA\nKIRA\n")

    assert main(["refresh", str(tmp_path / "absent.csv"), target]) == 1
    assert main(["check", target]) == 1
    assert main(["refresh", str(input_dir), target, "--format", "mixed"]) == 0
    assert_expected_star(spark, target)
    rejected_df = read_published_star(spark, target, also=["REJECTED_LINES"])[
        "REJECTED_LINES"
    ].frame
    assert_rows_equal(
        rejected_df.select("reason", "line_text"),
        [("broken_quote", '"left open'), ("unusable_file", "KIRA")],
    )

    assert main(["check", target]) == 0
    assert main(["export", target, str(tmp_path / "wide")]) == 0
    partition_dirs = {path.name for path in (tmp_path / "wide").glob("provincia=*")}
    assert partition_dirs == {
        "provincia=PICHINCHA",
        "provincia=GUAYAS",
        "provincia=NO_IDENTIFICADA",
    }


def test_cli_lists_and_runs_jobs(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "dim_tiempo" in capsys.readouterr().out
    command = [
        "run",
        "dim_tiempo",
        small_dir,
        "--target",
        str(tmp_path),
        "--output",
        str(tmp_path / "copy"),
    ]
    assert main(command) == 0
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "copy")),
        spark.read.parquet(str(tmp_path / "DIM_TIEMPO")),
    )
    assert main([*command, "--write-mode", "if_empty"]) == 1
