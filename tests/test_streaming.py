"""Tests for the streaming jobs, restarting each job after every batch of input files."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from rodante.catalog import jobs
from rodante.cli import main
from rodante.plans.star import FACT
from rodante.registry.fields import HEADERS, REQUIRED_FIELDS
from rodante.streaming.job import STATE_STORE_PROVIDER_KEY, registration_stream
from rodante.streaming.loads import CorrectionFeed, CsvIngest, StarLoad, line_stream
from rodante.streaming.matches import CorrectionMatch, Deduplication
from rodante.streaming.monitors import (
    CantonSessions,
    DailyProvinceTotals,
    RejectMonitor,
)
from tests.support import assert_rows_equal, at, failing_write, registrations


@pytest.fixture
def feed(spark, tmp_path):
    """Write one batch of rows per input stream, run a new job instance on the same target, and return its output."""

    def run(job_class, *batches):
        streams = []
        for index, rows in enumerate(batches):
            input_dir = str(tmp_path / f"inbox{index}")
            if rows:
                registrations(spark, rows).coalesce(1).write.parquet(
                    input_dir, mode="append"
                )
            streams.append(registration_stream(spark, input_dir))
        job = job_class(spark, str(tmp_path / "target"))
        job.catch_up(*streams)
        return job.read()

    return run


def naive_timestamp(**offset):
    return at(**offset).replace(tzinfo=None)


def test_csv_ingest_loads_files_exactly_once_after_failure(spark, tmp_path):
    header = ",".join(HEADERS[name][0] for name in REQUIRED_FIELDS)
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "target")
    input_dir.mkdir()
    # The malformed lines are synthetic test data.
    (input_dir / "b.csv").write_text(f'{header}\n1,KIRA\n1,KIRA\n\n"open\n{"," * 13}\n')
    (input_dir / "header_only.csv").write_text(header)
    CsvIngest(spark, target).catch_up(
        line_stream(spark, str(input_dir), files_per_batch=1)
    )

    (input_dir / "a.csv").write_text(
        f"{header}\n2,NA\n".replace(",", ";"), encoding="utf-8-sig"
    )
    (input_dir / "unusable.csv").write_text("MARCA\nKIRA\n\n")
    with failing_write("LOAD_LOG"), pytest.raises(StreamingQueryException):
        CsvIngest(spark, target).catch_up(line_stream(spark, str(input_dir)))
    job = CsvIngest(spark, target)
    job.catch_up(line_stream(spark, str(input_dir)))

    load_log = {
        row.file_name.rpartition("/")[2]: tuple(row[1:5])
        for row in job.read().collect()
    }
    assert load_log == {
        "a.csv": (True, 1, 0, 0),
        "b.csv": (True, 2, 2, 1),
        "header_only.csv": (True, 0, 0, 0),
        "unusable.csv": (False, 0, 1, 1),
    }
    assert_rows_equal(
        job.records.read().select("categoria", "marca"),
        [("1", "KIRA"), ("1", "KIRA"), ("2", None)],
    )
    assert_rows_equal(
        job.bad_lines.read().select("reason"),
        [("broken_quote",), ("too_many_cells",), ("unusable_file",)],
    )


def test_star_load_preserves_surrogate_keys_after_failure(feed):
    feed(StarLoad, [{"row_ord": 8, "marca": "B"}, {"row_ord": 9, "marca": None}])
    late_rows = [
        {"row_ord": 1, "marca": "A"},
        {"row_ord": 2, "marca": "NA"},
        {"row_ord": 3, "fecha_proceso": "--"},
    ]
    with failing_write(FACT), pytest.raises(StreamingQueryException):
        feed(StarLoad, late_rows)
    fact_df = feed(StarLoad, []).select(
        "row_ord", "marca", "vehiculo_key", "tiempo_key"
    )
    assert_rows_equal(
        fact_df, [(8, "B", 1, 1), (9, None, 2, 1), (1, "A", 3, 1), (2, None, 2, 1)]
    )


def test_stale_correction_does_not_overwrite_newer_record(spark, tmp_path, feed):
    CorrectionFeed(spark, str(tmp_path / "target")).seed(
        registrations(spark, [{"received_at": at(days=1)}])
    )
    feed(CorrectionFeed, [{"row_ord": 5, "received_at": at(days=3), "avaluo": "3"}])
    stale_rows = [
        {"received_at": at(days=3), "avaluo": "2"},
        {"codigo_vehiculo": "2", "avaluo": None},
    ]
    assert_rows_equal(
        feed(CorrectionFeed, stale_rows).select("record_code", "row_ord", "avaluo"),
        [("1", 5, 3.0), ("2", 2, None)],
    )


def test_late_rows_update_totals_for_their_event_date(feed):
    feed(
        DailyProvinceTotals,
        [{"fecha_proceso": "02/01/24", "received_at": at(days=9, seconds=-1)}],
    )
    late_rows = [
        {"fecha_proceso": "2024-01-02", "received_at": at(days=9)},
        {"canton": None, "avaluo": "?"},
    ]
    expected = [
        (date(2024, 1, 2), "PICHINCHA", 2, 20000.0, 1),
        (date(2024, 1, 15), "NO IDENTIFICADA", 1, None, 0),
    ]
    assert_rows_equal(
        feed(DailyProvinceTotals, [*late_rows, {"fecha_proceso": "01/13/24"}]), expected
    )


def test_alerts_only_when_reject_rate_exceeds_ten_percent(feed):
    feed(RejectMonitor, [{"received_at": at(hours=24)}] * 9)
    windows_df = feed(RejectMonitor, [{"received_at": at(hours=23), "pais": "ecuador"}])
    expected = [
        (0, 1, 1, True),
        (6, 10, 1, False),
        (12, 10, 1, False),
        (18, 10, 1, False),
        (24, 9, 0, False),
    ]
    assert_rows_equal(
        windows_df,
        [(naive_timestamp(hours=hour), *metrics) for hour, *metrics in expected],
    )


def test_late_row_merges_two_sessions(feed):
    timestamps = [
        at(minutes=0),
        at(minutes=60),
        at(minutes=60),
        at(minutes=90, microseconds=1),
    ]
    assert (
        feed(
            CantonSessions, [{"received_at": timestamp} for timestamp in timestamps]
        ).count()
        == 3
    )
    sessions_df = feed(
        CantonSessions,
        [{"received_at": at(minutes=30), "canton": " 17001"}, {"canton": " "}],
    )
    last_ts = naive_timestamp(minutes=90, microseconds=1)
    assert_rows_equal(
        sessions_df,
        [
            ("17001", naive_timestamp(minutes=0), naive_timestamp(minutes=60), 4),
            ("17001", last_ts, last_ts, 1),
        ],
    )


def test_deduplicates_across_restarts(spark, feed):
    feed(Deduplication, [{}, {}, {"marca": None}])
    deduplicated_df = feed(
        Deduplication,
        [{"received_at": at(days=-400)}, {"marca": "NA"}, {"marca": "alfa"}],
    )
    assert_rows_equal(deduplicated_df.select("marca"), [("ALFA",), (None,), ("alfa",)])
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_corrections_match_regardless_of_arrival_order(feed):
    delays = [
        {"microseconds": -1},
        {},
        {"hours": 720},
        {"hours": 720, "microseconds": 1},
    ]
    corrections = [
        {"received_at": at(days=10, **delay), "canton": None} for delay in delays
    ]
    feed(
        CorrectionMatch,
        [{"codigo_vehiculo": "2"}, {"codigo_vehiculo": "0"}],
        corrections,
    )
    second_corrections = [
        {"row_ord": 5, "codigo_vehiculo": "2"},
        {"row_ord": 6, "codigo_vehiculo": "0"},
    ]
    pairs_df = feed(
        CorrectionMatch,
        [{"row_ord": n, "received_at": at(days=10)} for n in (7, 8)],
        second_corrections,
    )
    expected = [(7, 2, True), (7, 3, True), (8, 2, True), (8, 3, True), (1, 5, False)]
    assert_rows_equal(
        pairs_df.select("row_ord", "update_row_ord", "canton_changed"), expected
    )


def test_running_stream_output_is_readable_between_batches(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = DailyProvinceTotals(spark, str(tmp_path / "target"))
    query = job.start(
        registration_stream(spark, str(input_dir)), every="100 milliseconds"
    )
    try:
        for expected_count in (1, 2):
            registrations(spark, [{}]).write.parquet(str(input_dir), mode="append")
            query.processAllAvailable()
            assert_rows_equal(job.read().select("row_count"), [(expected_count,)])
    finally:
        query.stop()


def test_cli_stream_processes_all_available_files(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    target = str(tmp_path / "target")
    registrations(spark, [{}, {}]).repartition(2).write.parquet(input_dir)
    assert main(["stream", "correction_match", target, input_dir]) == 1
    assert (
        main(["stream", "canton_sessions", target, input_dir, "--files-per-batch", "1"])
        == 0
    )
    assert_rows_equal(
        CantonSessions(spark, target).read(),
        [("17001", naive_timestamp(minutes=1), naive_timestamp(minutes=2), 2)],
    )


@pytest.mark.parametrize(
    "job, kind",
    [("registration_upsert", CorrectionFeed), ("fact_incremental_append", StarLoad)],
)
def test_stream_writes_all_batches_to_target_populated_by_batch_job(
    spark, tmp_path, job, kind
):
    input_dirs = [
        "data/registrations.parquet",
        "data/registration_updates.parquet",
        *["inbox"] * 4,
    ]
    for code, input_dir in enumerate(input_dirs, start=1):
        df = registrations(spark, [{"row_ord": code, "codigo_vehiculo": str(code)}])
        df.coalesce(1).write.parquet(str(tmp_path / input_dir), mode="append")
    jobs()[job](spark, str(tmp_path / "data"), str(tmp_path / "target"))
    streaming_job = kind(spark, str(tmp_path / "target"))
    streaming_job.catch_up(
        registration_stream(spark, str(tmp_path / "inbox"), files_per_batch=1)
    )
    assert_rows_equal(
        streaming_job.read().select("row_ord"), [(code,) for code in range(1, 7)]
    )


def test_skewed_join_key_emits_each_pair_exactly_once_after_failure(
    spark, either_plan, tmp_path, feed
):
    def make_rows(start: int) -> list[dict]:
        codes = {
            row_ord: str(row_ord) if row_ord % 3 else "999"
            for row_ord in range(start, start + 30)
        }
        return [
            {"row_ord": row_ord, "codigo_vehiculo": code, "received_at": at()}
            for row_ord, code in codes.items()
        ]

    feed(CorrectionMatch, make_rows(0), make_rows(30))
    with failing_write("CODED_STATEMENTS"), pytest.raises(StreamingQueryException):
        feed(CorrectionMatch, make_rows(30), make_rows(0))
    expected = [
        (old, new)
        for old in range(60)
        for new in range(60)
        if old == new or old % 3 == new % 3 == 0
    ]
    assert_rows_equal(
        feed(CorrectionMatch, [], []).select("row_ord", "update_row_ord"), expected
    )
    assert (
        CorrectionMatch(spark, str(tmp_path / "target")).statements.read().count()
        == 120
    )
