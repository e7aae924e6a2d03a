"""Idempotency, failure and retry tests for the incremental jobs. Happy-path results are checked against SQL elsewhere."""

from datetime import date

import pytest

from rodante import settings
from rodante.catalog import jobs
from rodante.cli import main
from rodante.errors import LoadConflictError
from rodante.incremental import growing_star
from rodante.incremental.by_date import RegistrationsByDate
from rodante.incremental.current_records import CurrentRecords, RevertibleRecords
from rodante.incremental.growing_star import IncrementalStar
from rodante.incremental.summary import BrandProvinceSummary
from rodante.plans.star import FACT, VEHICULO
from rodante.session import session_settings
from rodante.sources import loaded_table
from rodante.sources.ledger import Load
from rodante.sources.loaded_table import LoadedTable
from tests.support import assert_rows_equal, at, failing_write, registrations


def test_delivery_is_added_exactly_once_after_failure(spark, tmp_path):
    first_df = registrations(spark, [{"marca": "B"}, {"marca": "A"}])
    second_df = registrations(
        spark, [{"marca": "C"}, {"marca": " a"}, {"marca": "D", "fecha_proceso": "--"}]
    )
    IncrementalStar(spark, str(tmp_path)).add(first_df, 1)
    with failing_write(FACT), pytest.raises(OSError):
        IncrementalStar(spark, str(tmp_path)).add(second_df, 2)
    star = IncrementalStar(spark, str(tmp_path))
    star.add(second_df, 2)
    star.add(second_df, 2)

    star_tables = star.tables()
    assert_rows_equal(
        star_tables["DIM_VEHICULO"].frame.select("vehiculo_key", "marca"),
        enumerate("BACD", start=1),
    )
    fact_df = star_tables[FACT].frame.select("delivery", "row_ord", "vehiculo_key")
    assert_rows_equal(fact_df, [(1, 1, 1), (1, 2, 2), (2, 1, 3), (2, 2, 2)])


def test_extending_large_dimension_returns_only_members_in_small_delivery(
    spark, tmp_path
):
    table = growing_star.dimension_table(spark, str(tmp_path), VEHICULO)
    with session_settings(
        spark, {settings.BROADCAST_BYTES_KEY: "2000", settings.TASK_ROWS_KEY: "10"}
    ):
        for delivery, models in enumerate([range(100), [7, 100]], start=1):
            df = registrations(spark, [{"modelo": str(model)} for model in models])
            members = growing_star.extend_dimension(
                table, VEHICULO, df, Load(delivery, delivery)
            )
    assert_rows_equal(
        members.frame.select("vehiculo_key", "modelo"), [(8, "7"), (101, "100")]
    )
    assert table.read().count() == 101


def test_dimension_compaction_preserves_surrogate_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(loaded_table, "PARTS_PER_MERGE", 2)
    table = LoadedTable(spark, str(tmp_path))
    for delivery, brand in enumerate("CBA", start=1):
        growing_star.extend_dimension(
            table,
            VEHICULO,
            registrations(spark, [{"marca": brand}]),
            Load(delivery, delivery),
        )
    assert table.part_count() == 2
    members_df = table.read().select("vehiculo_key", "marca", "first_delivery")
    assert_rows_equal(members_df, [(1, "C", 1), (2, "B", 2), (3, "A", 3)])


def test_small_upserts_are_appended_then_compacted(spark, tmp_path):
    def make_version(code: int | str, day: int, avaluo: str) -> dict:
        return {
            "codigo_vehiculo": str(code),
            "received_at": at(days=day),
            "avaluo": avaluo,
        }

    deliveries = [
        [make_version(code, 5, "first") for code in range(1, 41)],
        [
            make_version(1, 6, "newer"),
            make_version(2, 4, "stale"),
            make_version(3, 5, "tie"),
            make_version(50, 1, "new"),
        ],
        [
            make_version(1, 7, "newest"),
            make_version(50, 2, "again"),
            make_version("S/N", 9, "uncoded"),
        ],
        [make_version(code, 6, "bulk") for code in range(1, 21)],
    ]
    records = CurrentRecords(spark, str(tmp_path))
    expected = {}
    for delivery, (rows, expected_parts) in enumerate(
        zip(deliveries, [1, 2, 3, 1]), start=1
    ):
        for _ in range(2):
            records.merge(registrations(spark, rows), delivery)
        for row in rows:
            code, received_at = row["codigo_vehiculo"], row["received_at"]
            latest_received_at, _, first_delivery = expected.get(
                code, (received_at, None, delivery)
            )
            if code.isdigit() and received_at >= latest_received_at:
                expected[code] = received_at, row["avaluo"], first_delivery
        actual_df = records.read().select("record_code", "avaluo", "first_delivery")
        assert_rows_equal(
            actual_df, [(code, *values[1:]) for code, values in expected.items()]
        )
        assert (
            LoadedTable(spark, str(tmp_path / "CURRENT_RECORDS")).part_count()
            == expected_parts
        )
    assert_rows_equal(
        records.uncoded.read().select("avaluo", "delivery"), [("uncoded", 3)]
    )


def test_summary_is_correct_after_retry_and_outlier_correction(spark, tmp_path):
    initial_rows = [
        {"codigo_vehiculo": "1", "avaluo": "1e300"},
        {"codigo_vehiculo": "2", "avaluo": "10.25"},
        {"codigo_vehiculo": "3", "marca": "GONE"},
    ]
    updates = [
        {"codigo_vehiculo": "1", "avaluo": "5"},
        {"codigo_vehiculo": "4", "avaluo": "0"},
        {"codigo_vehiculo": "3", "marca": None, "avaluo": "?"},
    ]
    summary = BrandProvinceSummary(spark, str(tmp_path))
    summary.apply(registrations(spark, initial_rows), 1)
    with failing_write("CURRENT_RECORDS"), pytest.raises(OSError):
        summary.apply(registrations(spark, updates), 2)
    for _ in range(2):
        summary.apply(registrations(spark, updates), 2)
    assert_rows_equal(
        summary.read(),
        [("ALFA", "PICHINCHA", 3, 3, 15.25), (None, "PICHINCHA", 1, 0, None)],
    )


def test_reload_overwrites_only_affected_partitions_and_clears_empty_ones(
    spark, tmp_path
):
    def make_row(code: str, day: int | None) -> dict:
        return {"codigo_vehiculo": code, "fecha_proceso": day and f"2024-01-0{day}"}

    def list_partition_files(day: int) -> set:
        return set((tmp_path / "rows" / f"fecha=2024-01-0{day}").glob("*.parquet"))

    table = RegistrationsByDate(spark, str(tmp_path))
    table.load(
        registrations(
            spark,
            [make_row("1", 1), make_row("2", 2), make_row("3", None), make_row("0", 3)],
        ),
        1,
    )
    unaffected_files = list_partition_files(1)
    corrections_df = registrations(
        spark, [make_row("2", 3), make_row("3", 4), make_row("0", 3)]
    )

    with failing_write("fecha=2024-01-02"), pytest.raises(OSError):
        table.apply(corrections_df, 2)
    for _ in range(2):
        RegistrationsByDate(spark, str(tmp_path)).apply(corrections_df, 2)

    assert unaffected_files and list_partition_files(1) == unaffected_files
    expected = [("1", 1), ("0", 3), ("0", 3), ("2", 3), ("3", 4)]
    assert_rows_equal(
        table.read().select("codigo_vehiculo", "fecha"),
        [(code, date(2024, 1, day)) for code, day in expected],
    )
    assert_rows_equal(
        table.report(2),
        [
            (date(2024, 1, 1), 1, 0, 0, 1),
            (date(2024, 1, 2), 1, 1, 0, 0),
            (date(2024, 1, 3), 1, 0, 2, 3),
            (date(2024, 1, 4), 0, 0, 1, 1),
            (None, 1, 1, 0, 0),
        ],
    )


@pytest.mark.parametrize(
    "job, columns, expected",
    [
        (
            "dim_vehiculo_stable_keys",
            ["marca", "first_delivery"],
            [("A", 1), ("B", 2), ("C", 3)],
        ),
        (
            "fact_incremental_append",
            ["delivery", "vehiculo_key"],
            [(1, 1), (2, 2), (3, 3)],
        ),
        (
            "registration_upsert",
            ["delivery", "outcome"],
            [(1, "kept"), (2, "kept"), (3, "inserted")],
        ),
        (
            "summary_incremental_merge",
            ["marca", "record_count"],
            [("A", 1), ("B", 1), ("C", 1)],
        ),
        (
            "late_date_reload",
            ["rows_before", "rows_inserted", "rows_after"],
            [(2, 1, 3)],
        ),
    ],
)
def test_third_delivery_is_loaded_into_existing_target_exactly_once(
    spark, tmp_path, caplog, job, columns, expected
):
    caplog.set_level("INFO", "rodante")
    for brand in "BC":
        for table, table_brand in (
            ("registrations", "A"),
            ("registration_updates", brand),
        ):
            df = registrations(
                spark,
                [{"marca": table_brand, "codigo_vehiculo": str(ord(table_brand))}],
            )
            df.write.parquet(str(tmp_path / brand / f"{table}.parquet"))
    jobs()[job](spark, str(tmp_path / "B"), str(tmp_path / "target"))
    for _ in range(2):
        assert_rows_equal(
            jobs()[job](spark, str(tmp_path / "C"), str(tmp_path / "target")).select(
                *columns
            ),
            expected,
        )
    assert "skipping it" in caplog.text


def test_reused_delivery_number_with_different_rows_is_rejected(spark, tmp_path):
    records = CurrentRecords(spark, str(tmp_path))
    records.merge(registrations(spark, [{}]), 1)
    with pytest.raises(LoadConflictError):
        records.merge(registrations(spark, [{"marca": "OTHER"}]), 1)
    with pytest.raises(LoadConflictError, match="without keeping its versions"):
        RevertibleRecords(spark, str(tmp_path)).withdraw(1)


def test_summary_catches_up_on_missed_loads(spark, tmp_path):
    first_df, second_df, third_df, fourth_df = (
        registrations(spark, [{"codigo_vehiculo": code}]) for code in "1234"
    )
    summary = BrandProvinceSummary(spark, str(tmp_path))
    summary.apply(first_df)
    with failing_write("BRAND_PROVINCE_SUMMARY"), pytest.raises(OSError):
        summary.apply(second_df)
    CurrentRecords(spark, str(tmp_path)).merge(third_df)
    summary.apply(fourth_df)
    assert_rows_equal(summary.read().select("record_count"), [(4,)])


def test_withdrawing_delivery_restores_superseded_versions(
    spark, either_plan, tmp_path
):
    def make_version(code: int, day: int) -> dict:
        return {"codigo_vehiculo": str(code), "received_at": at(days=day)}

    deliveries = [
        [make_version(1, 1), make_version(2, 1)],
        [make_version(1, 9), make_version(3, 9), make_version(4, 2)],
        [make_version(1, 5), make_version(4, 5)],
    ]
    target = str(tmp_path / "target")
    for delivery, rows in enumerate(deliveries, start=1):
        registrations(spark, rows).write.parquet(str(tmp_path / str(delivery)))
        assert main(["merge", str(tmp_path / str(delivery)), target]) == 0
    records = RevertibleRecords(spark, target)
    for command in (
        ["withdraw", target, "2"],
        ["withdraw", target, "2"],
        ["merge", str(tmp_path / "2"), target],
    ):
        assert main(command) == 0
        current_df = records.read().select("record_code", "delivery", "first_delivery")
        assert_rows_equal(current_df, [("1", 3, 1), ("2", 1, 1), ("4", 3, 3)])
    records.withdraw(3)
    assert_rows_equal(
        records.read().select("record_code", "delivery"), [("1", 1), ("2", 1)]
    )
    assert main(["withdraw", target, "9"]) == 1 and main(["loads", target]) == 0
    expected_log = [
        *(("delivery", delivery) for delivery in (1, 2, 3)),
        ("withdrawal", 2),
        ("withdrawal", 3),
    ]
    assert_rows_equal(records.ledger.log().select("kind", "delivery"), expected_log)
