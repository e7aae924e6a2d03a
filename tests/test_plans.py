"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from rodante import settings
from rodante.catalog import jobs
from rodante.incremental.history import build_scd2_history
from rodante.operators.pair_join import pair_join
from rodante.plans import star
from rodante.plans.extensions import build_record_dimension
from rodante.registry import tables
from rodante.session import session_settings
from tests.support import (
    TINY_LIMITS_CONF,
    assert_rows_equal,
    get_formatted_plan,
    registrations,
)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("lookup_fanout_audit", {"canton"}),
        ("distinct_dates", {"row_ord", "fecha_proceso"}),
        ("row_count_reconciliation", {"pais", "fecha_proceso", "canton"}),
        (
            "registration_cube",
            {"marca", "avaluo", "fecha_proceso", "tipo_combustible", "canton"},
        ),
        ("approx_appraisal_quantiles", {"avaluo", "canton"}),
    ],
)
def test_job_uses_single_scan_with_column_pruning(spark, small_dir, name, columns):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>", get_formatted_plan(jobs()[name](spark, small_dir))
    )
    assert [set(re.findall(r"(\w+):", scan)) for scan in scans] == [columns]


def test_top_models_applies_partial_limit_before_ranking_shuffle(spark, small_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_formatted_plan(jobs()["top_models_by_province"](spark, small_dir)),
    )


def test_large_dimension_key_assignment_avoids_single_partition(spark, small_dir):
    with session_settings(spark, TINY_LIMITS_CONF):
        plan = get_formatted_plan(
            build_record_dimension(tables.registrations(spark, small_dir))
        )
    assert not re.search("SinglePartition|Coalesce|Window", plan)


def test_chained_steps_on_hot_key_do_not_duplicate_subplans(spark):
    df = registrations(
        spark, [{"canton": str(i // 3)} for i in range(90)] + [{"codigo_vehiculo": "2"}]
    )
    with session_settings(spark, TINY_LIMITS_CONF):
        history_df = build_scd2_history([df])
        assert (
            len(re.findall(r"\(\d+\) Scan ExistingRDD", get_formatted_plan(history_df)))
            == 3
        )
    assert_rows_equal(history_df, build_scd2_history([df]))


def test_fact_columns_are_pruned_before_shuffle_join_with_large_vehicle_dimension(
    spark, medium_dir, tmp_path
):
    df = tables.registrations(spark, medium_dir)
    dimensions = star.load_dimensions(df, str(tmp_path))
    conf = {
        **TINY_LIMITS_CONF,
        settings.BROADCAST_BYTES_KEY: str(dimensions["DIM_VEHICULO"].total_bytes - 1),
    }
    with session_settings(spark, conf):
        plan = get_formatted_plan(
            star.resolve_source_keys(
                df, star.Mode.RAW.dimensions, dimensions, star.KEYS, "inner"
            )
        )
    exchanges = " ".join(re.findall(r"\) Exchange\nInput.*", plan))
    assert (
        "tiempo_key" in exchanges
        and not re.search("combustible|canton|fecha", exchanges)
        and "avaluo" not in plan
    )


@pytest.mark.parametrize("left_rows, right_rows", [(300, 6), (6, 300)])
def test_pair_join_splits_hot_key_across_partitions(spark, left_rows, right_rows):
    left_df, right_df = (
        spark.range(row_count).selectExpr(
            "IF(id % 3 = 0, -1, id) AS key", f"id AS {side}_id"
        )
        for side, row_count in (("left", left_rows), ("right", right_rows))
    )
    with session_settings(spark, TINY_LIMITS_CONF):
        pairs_df = pair_join(left_df, right_df, ["key"])
        assert_rows_equal(pairs_df, left_df.join(right_df, "key"))
        partition_sizes_df = pairs_df.groupBy(spark_partition_id()).count()
        assert partition_sizes_df.agg(F.max("count")).first()[0] < pairs_df.count() / 2
