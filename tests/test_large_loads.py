"""What large loads shuffle and write. All records, and the odd texts among them, are made up for the tests."""

import pytest
from pyspark.sql.functions import col, expr

from rodante import settings
from rodante.incremental.by_date import RegistrationsByDate
from rodante.incremental.current_records import (
    CurrentRecords,
    RevertibleRecords,
    get_latest_versions,
)
from rodante.incremental.history import build_scd2_history
from rodante.incremental.summary import BrandProvinceSummary
from rodante.operators.lookup import null_safe_join, bloom_filter_lookup
from rodante.operators.packing import Packing
from rodante.plans import export, refresh
from rodante.plans.refresh import Source, refresh_star
from rodante.plans.star import load_star
from rodante.quality.star_checks import compare_stars
from rodante.session import HUGE_METHOD_LIMIT_KEY, session_settings
from rodante.sources.ledger import StreamBatch
from rodante.streaming.job import registration_stream
from rodante.streaming.matches import (
    CorrectionMatch,
    Deduplication,
    _prepare_match_events,
)
from tests.support import (
    assert_rows_equal,
    at,
    get_formatted_plan,
    registrations,
    shuffled_columns,
    written_plans,
)

SMALL_BUCKETS_CONF = {settings.TASK_ROWS_KEY: "12"}


def registrations_with_codes(spark, codes, **fields):
    return registrations(
        spark, [{"codigo_vehiculo": str(code), **fields} for code in codes]
    )


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Record the column names of every checkpointed DataFrame."""
    dataframe_cls = type(spark.range(0))
    column_names = set()
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df, *args):
        column_names.update(df.columns)
        return original_checkpoint(df, *args)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return column_names


def test_packing_round_trips_string_columns(spark):
    df = registrations(
        spark,
        [{"marca": text} for text in (None, "", "ñ ", "\x1e", "a\x1fb", "broken")],
    )
    df = df.withColumn("marca", expr("IF(marca = 'broken', string(X'41FF'), marca)"))
    packing = Packing.of(df)
    brand_bytes = col("marca").cast("binary")
    packed_df = packing.pack(df)
    assert len(packed_df.columns) == 4
    assert_rows_equal(
        packing.unpack(packed_df.repartition(2)).withColumn("marca", brand_bytes),
        df.withColumn("marca", brand_bytes),
    )


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_bloom_filter_lookup_matches_null_safe_join(spark, how):
    df, lookup_df = (
        spark.range(0, 900, step).selectExpr("nullif(id % 800, 0) AS key")
        for step in (1, 9)
    )
    with session_settings(spark, {settings.BROADCAST_BYTES_KEY: "300"}):
        actual_df = bloom_filter_lookup(df, lookup_df, ["key"], how)
    assert "_bits" in get_formatted_plan(actual_df)
    assert_rows_equal(actual_df, null_safe_join(df, lookup_df, ["key"], how))


def test_small_withdrawal_preserves_base_files_and_is_visible_to_later_loads(
    spark, tmp_path
):
    records = RevertibleRecords(spark, str(tmp_path))
    with session_settings(spark, SMALL_BUCKETS_CONF), written_plans(
        str(tmp_path)
    ) as plans:
        records.merge(registrations_with_codes(spark, range(1, 51)), 1)
    assert len(plans) == 3 and "Exchange" not in "".join(plans)
    base_files = set(records.read().inputFiles())
    records.merge(registrations_with_codes(spark, ["S/N", "S/N", 1, 2, 70, 71]), 2)
    records.withdraw(2)
    records.merge(registrations_with_codes(spark, [1, 70]), 3)
    assert base_files < set(records.read().inputFiles())
    expected = [
        ("1", 3, 1),
        ("70", 3, 3),
        *((str(code), 1, 1) for code in range(2, 51)),
    ]
    assert_rows_equal(
        records.read().select("record_code", "delivery", "first_delivery"), expected
    )


def test_large_delivery_is_bucketed_without_second_shuffle(spark, tmp_path):
    records = CurrentRecords(spark, str(tmp_path))
    df = registrations_with_codes(spark, [*range(1, 61), 5, *[7] * 40])
    with session_settings(spark, SMALL_BUCKETS_CONF), written_plans(
        "CURRENT_RECORDS"
    ) as plans:
        records.merge(df, 1)
    assert "Exchange" not in plans[0] and 4 <= len(records.read().inputFiles()) <= 16
    assert_rows_equal(records.read().drop("first_delivery"), get_latest_versions(df, 1))
    records.merge(registrations_with_codes(spark, [7]), 2)
    assert records.read().where("delivery = 2").isEmpty()


def test_batch_that_triggers_compaction_shuffles_packed_columns(spark, tmp_path):
    records = CurrentRecords(spark, str(tmp_path))
    records.merge(registrations_with_codes(spark, range(1, 41)))
    with session_settings(spark, SMALL_BUCKETS_CONF), written_plans(
        "CURRENT_RECORDS"
    ) as plans:
        records.merge(
            registrations_with_codes(spark, range(1, 21), marca="NEW"),
            StreamBatch("feed", 0),
        )
    assert "marca" not in shuffled_columns(*plans)
    assert_rows_equal(
        records.read().groupBy("marca").count(), [("ALFA", 20), ("NEW", 20)]
    )


def test_match_candidates_exclude_uncorrected_registrations(spark, tmp_path):
    batch_df = _prepare_match_events(
        registrations_with_codes(spark, range(1, 50)), False
    ).union(_prepare_match_events(registrations_with_codes(spark, [3, 99]), True))
    candidates_df = CorrectionMatch(spark, str(tmp_path))._candidates(batch_df)
    assert_rows_equal(
        candidates_df.select("record_code", "is_correction"),
        [("3", False), ("3", True), ("99", True)],
    )


def test_initial_summary_load_shuffles_records_once(spark, tmp_path):
    summary = BrandProvinceSummary(spark, str(tmp_path))
    with session_settings(spark, SMALL_BUCKETS_CONF), written_plans(
        "CURRENT_RECORDS"
    ) as plans:
        summary.apply(registrations_with_codes(spark, [*range(1, 51), 1], avaluo="2"))
    assert "Exchange" not in plans[0]
    assert_rows_equal(summary.read(), [("ALFA", "PICHINCHA", 50, 50, 100.0)])


def test_scd2_history_partition_count_scales_with_input_size(spark):
    with session_settings(
        spark, {**SMALL_BUCKETS_CONF, settings.TASK_BYTES_KEY: "100"}
    ):
        sizes = [
            factor * (12 + spark.sparkContext.defaultParallelism) for factor in (2, 8)
        ]
        small_input_partitions, large_input_partitions = (
            build_scd2_history(
                [registrations_with_codes(spark, range(1, size))]
            ).rdd.getNumPartitions()
            for size in sizes
        )
    assert large_input_partitions > 3 * small_input_partitions


def test_star_schema_comparison_bounds_task_size(spark, tmp_path):
    old_path = str(tmp_path / "old")
    new_path = str(tmp_path / "new")
    for target, models in (
        (old_path, [*range(9), *[0] * 30]),
        (new_path, [*range(1, 10), *[0] * 20]),
    ):
        refresh_star(
            spark,
            Source(registrations(spark, [{"modelo": str(model)} for model in models])),
            target,
            "conformed",
        )
    with session_settings(
        spark,
        {
            **SMALL_BUCKETS_CONF,
            settings.BROADCAST_BYTES_KEY: "600",
            settings.TASK_BYTES_KEY: "1000",
        },
    ):
        diff_df = compare_stars(spark, old_path, new_path).select(
            "modelo", "old_rows", "new_rows"
        )
    assert_rows_equal(diff_df, [("0", 31, 20), ("9", 0, 1)])
    assert diff_df.rdd.getNumPartitions() > 20


def test_deduplication_shuffles_packed_columns(spark, tmp_path, capsys):
    registrations_with_codes(spark, [1, 2, 1], marca="a\x1fb").union(
        registrations_with_codes(spark, [1, 1])
    ).write.parquet(str(tmp_path / "inbox"))
    job = Deduplication(spark, str(tmp_path / "target"))
    query = job.start(registration_stream(spark, str(tmp_path / "inbox")))
    query.awaitTermination()
    query.explain()
    assert "_joined_texts" in capsys.readouterr().out
    assert_rows_equal(
        job.read().select("codigo_vehiculo", "marca"),
        [("1", "a\x1fb"), ("2", "a\x1fb"), ("1", "ALFA")],
    )


def test_date_partitioned_load_shuffles_packed_columns_and_bloom_filters_deletes(
    spark, tmp_path
):
    table = RegistrationsByDate(spark, str(tmp_path))
    with written_plans(f"{tmp_path}/rows") as plans:
        table.load(registrations_with_codes(spark, range(1, 60)), 1)
    assert "marca" not in shuffled_columns(*plans)
    with session_settings(spark, {settings.BROADCAST_BYTES_KEY: "200"}), written_plans(
        "pending"
    ) as plans:
        table.apply(registrations_with_codes(spark, range(50, 70)), 2)
    assert "_bits" in plans[0]
    assert_rows_equal(table.report(2).drop("fecha"), [(59, 10, 20, 69)])


def test_export_allows_one_concurrent_writer_per_province(spark, tmp_path, monkeypatch):
    original_write_csv = export.write_csv
    open_file_limits = []

    def write_csv_spy(*args, **kwargs) -> None:
        open_file_limits.append(int(spark.conf.get(export.OPEN_FILES)))
        original_write_csv(*args, **kwargs)

    monkeypatch.setattr(export, "write_csv", write_csv_spy)
    cantons = ["17001", "09001", "17001"]
    star = load_star(
        registrations(spark, [{"canton": canton} for canton in cantons]),
        str(tmp_path / "star"),
    )
    assert_rows_equal(
        export.export_by_province(star, str(tmp_path / "export")).select("canton"),
        zip(cantons),
    )
    assert (
        open_file_limits[0] > len(export.PROVINCE_FOLDERS)
        and spark.conf.get(export.OPEN_FILES) == "0"
    )


def test_corrections_are_merged_and_bucketed_in_one_shuffle(
    spark, tmp_path, checkpointed
):
    records = CurrentRecords(spark, str(tmp_path))
    records.merge(
        registrations_with_codes(spark, range(1, 301), received_at=at(days=1))
    )
    stale_df = registrations_with_codes(spark, range(1, 11))
    newer_df = registrations_with_codes(
        spark, [*range(261, 311), *[300] * 40], received_at=at(days=2)
    )
    with session_settings(spark, SMALL_BUCKETS_CONF), written_plans(
        "CURRENT_RECORDS"
    ) as plans:
        records.merge(stale_df.union(newer_df))
    assert "Exchange" not in plans[0] and checkpointed == {"record_code"}
    expected = [
        (str(code), 1 + (code > 260), 1 + (code > 300)) for code in range(1, 311)
    ]
    assert_rows_equal(
        records.read().select("record_code", "delivery", "first_delivery"), expected
    )


def test_stream_batches_are_sized_by_row_count_and_read_with_column_pruning(
    spark, tmp_path
):
    records = CurrentRecords(spark, str(tmp_path))
    with session_settings(spark, SMALL_BUCKETS_CONF):
        records.merge(
            registrations_with_codes(spark, range(1, 61)), StreamBatch("feed", 0)
        )
    assert len(records.read().inputFiles()) == 8
    records.merge(
        registrations_with_codes(spark, [1, 2], canton="09001"), StreamBatch("other", 0)
    )
    cantons_df = records.read().select("canton")
    assert "modelo" not in get_formatted_plan(cantons_df)
    assert_rows_equal(
        cantons_df.groupBy("canton").count(), [("09001", 2), ("17001", 58)]
    )


@pytest.mark.parametrize("corrected", [5, 30])
def test_summary_applies_corrections_without_checkpointing_full_rows(
    spark, tmp_path, checkpointed, corrected
):
    summary = BrandProvinceSummary(spark, str(tmp_path))
    unchanged_count = 50 - corrected
    summary.apply(registrations_with_codes(spark, range(1, 51), avaluo="2"))
    summary.apply(
        registrations_with_codes(
            spark, range(1, corrected + 1), marca="NEW", avaluo="3"
        )
    )
    assert checkpointed == {"record_code"}
    totals_df = summary.read().select("marca", "record_count", "avaluo_sum")
    assert_rows_equal(
        totals_df,
        [
            ("ALFA", unchanged_count, 2.0 * unchanged_count),
            ("NEW", corrected, 3.0 * corrected),
        ],
    )


def test_refresh_caps_codegen_method_size_at_jit_limit(spark, tmp_path, monkeypatch):
    original_replace_table = refresh.replace_table
    method_limits = set()

    def replace_table_spy(*args):
        method_limits.add(spark.conf.get(HUGE_METHOD_LIMIT_KEY))
        return original_replace_table(*args)

    monkeypatch.setattr(refresh, "replace_table", replace_table_spy)
    counts = dict(
        refresh_star(
            spark, Source(registrations_with_codes(spark, [1, 2])), str(tmp_path)
        ).collect()
    )
    assert counts["FACT_MATRICULACIONES"] == 2
    assert (
        method_limits == {"8000"}
        and spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
    )
