"""Tests that evaluate the models against holdout data, simple baselines and a direct least-squares fit."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from rodante.functions.dates import utc_minute
from rodante.learning import queries
from rodante.learning.forecast import backtest_intake
from rodante.learning.imputation import impute_appraisals, impute_classes
from rodante.learning.price_index import price_index
from rodante.learning.segments import market_segments
from rodante.registry import sql, tables
from rodante.session import session_settings
from tests.support import (
    TINY_LIMITS_CONF,
    assert_rows_equal,
    at,
    registrations,
    run_sql,
)


@pytest.fixture(params=["small_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def typed_rows(data_dir: str) -> pd.DataFrame:
    return run_sql(f"FROM {sql.REGISTRATIONS}", data_dir).to_pandas()


def split_by_role(
    result_df, data_dir: str, is_labelled
) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = typed_rows(data_dir).merge(
        result_df.toArrow().to_pandas(), on="row_ord", how="outer", validate="1:1"
    )
    labelled_role = np.where(pdf.received_at.dt.minute % 5 == 0, "holdout", "train")
    assert (pdf.row_role == np.where(is_labelled(pdf), labelled_role, "imputed")).all()
    return pdf[pdf.row_role == "train"], pdf[pdf.row_role == "holdout"]


def test_appraisal_imputation_beats_class_median_baseline(spark, data_dir):
    train, holdout = split_by_role(
        queries.appraisal_imputation(spark, data_dir),
        data_dir,
        lambda pdf: pdf.avaluo > 0,
    )
    class_median = train.groupby("clase_cleaned", dropna=False).avaluo.median()
    baseline = holdout.clase_cleaned.map(class_median).fillna(train.avaluo.median())

    def median_abs_log_error(predicted: pd.Series) -> float:
        return np.log(predicted / holdout.avaluo).abs().median()

    assert median_abs_log_error(holdout.predicted_avaluo) <= 0.5 * median_abs_log_error(
        baseline
    )


def test_class_imputation_beats_majority_class_baseline(spark, data_dir):
    result_df = queries.vehicle_class_imputation(spark, data_dir)
    train, holdout = split_by_role(
        result_df, data_dir, lambda pdf: pdf.clase_cleaned.fillna("") != ""
    )
    assert {row.predicted_clase for row in result_df.collect()} <= set(
        train.clase_cleaned
    )
    baseline_errors = (holdout.clase_cleaned != train.clase_cleaned.mode()[0]).sum()
    assert (
        holdout.predicted_clase != holdout.clase_cleaned
    ).sum() <= 0.2 * baseline_errors


@pytest.mark.parametrize(
    "impute, label", [(impute_appraisals, "avaluo"), (impute_classes, "clase")]
)
def test_predictions_are_independent_of_holdout_labels_and_query_plan(
    spark, awkward_dir, impute, label
):
    df = tables.registrations(spark, awkward_dir)
    predictions = impute(df).drop("row_role").toArrow()
    assert predictions.num_rows == df.count() and predictions.column(1).null_count == 0

    is_holdout = utc_minute(col("received_at")) % 5 == 0
    relabelled_df = df.withColumn(
        label, when(is_holdout, "12345").otherwise(col(label))
    ).repartition(3)
    with session_settings(spark, TINY_LIMITS_CONF):
        assert_rows_equal(impute(relabelled_df).drop("row_role"), predictions)


@pytest.mark.parametrize("appraisals", [["1.797e308"], ["5e-324"], ["?", "0"]])
def test_predicted_appraisals_are_always_finite_and_positive(spark, appraisals):
    predictions = impute_appraisals(
        registrations(spark, [{"avaluo": text} for text in appraisals])
    ).collect()
    assert all(0 < row.predicted_avaluo < math.inf for row in predictions)


def test_segments_converge_with_low_within_cluster_variance(spark, data_dir):
    segments = (
        queries.vehicle_market_segments(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("categoria")
        .sort_index()
    )
    pdf = typed_rows(data_dir).query("avaluo > 0 and cilindraje >= 0")
    means = (
        pd.concat([np.log(pdf.avaluo), np.log1p(pdf.cilindraje)], axis=1)
        .groupby(pdf.categoria)
        .mean()
    )
    assert list(segments.index) == list(means.index) and np.allclose(
        segments.iloc[:, :2], means
    )
    assert set(segments.segment_no) == set(range(1, 9))

    points = (means - means.mean()) / means.std(ddof=0)
    centroids = points.groupby(segments.segment_no).mean().to_numpy()
    sq_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(points)), segments.segment_no - 1
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.15 * (points.to_numpy() ** 2).sum()


@pytest.mark.parametrize("distinct_points", [1, 3, 8, 9])
def test_segment_count_matches_distinct_points_up_to_limit(spark, distinct_points):
    values = [10**12, *range(1000, 1008)][:distinct_points] + [
        1000 if distinct_points > 1 else 10**12
    ] * 200
    df = registrations(
        spark,
        [
            {"categoria": str(code), "avaluo": str(value)}
            for code, value in enumerate(values)
        ],
    )
    assignments = (
        market_segments(df).select("log_avaluo", "segment_no").distinct().collect()
    )
    assert len(assignments) == distinct_points
    assert {row.segment_no for row in assignments} == set(
        range(1, min(distinct_points, 8) + 1)
    )


def test_price_index_matches_direct_least_squares_fit(spark):
    rng = random.Random(6)
    sales = [
        (rng.randrange(12), rng.randrange(5), rng.uniform(1e3, 1e5)) for _ in range(200)
    ]
    sales += [(12, 4, 500.0), (12, 5, 700.0)]
    design_matrix = [
        [code == c for c in range(13)] + [month == m for m in range(1, 6)]
        for code, month, _ in sales
    ]
    coefficients = np.linalg.lstsq(
        np.array(design_matrix, float),
        np.log([value for *_, value in sales]),
        rcond=None,
    )[0]

    sales += [(13, 6, 100.0), (13, 7, 200.0)]
    rows = [
        {"categoria": str(c), "received_at": at(days=31 * m), "avaluo": repr(v)}
        for c, m, v in sales
    ]
    rows += [{"categoria": "NA"}, {"avaluo": "-1"}]
    expected_index = [100.0, *map(float, 100 * np.exp(coefficients[13:])), None, None]
    expected = [
        (
            date(2024, m + 1, 1),
            sum(month == m for _, month, _ in sales),
            expected_index[m],
        )
        for m in range(8)
    ]
    assert_rows_equal(price_index(registrations(spark, rows)), expected)
    assert_rows_equal(
        price_index(registrations(spark, [{}])), [(date(2024, 1, 1), 1, 100.0)]
    )


def test_forecast_beats_historical_mean_baseline(spark, medium_dir):
    pdf = typed_rows(medium_dir)
    days = pdf.received_at.dt.normalize()
    horizon_start = days.max() - pd.Timedelta(days=27)
    baseline = (
        pdf[days < horizon_start].provincia_nombre.value_counts()
        / (horizon_start - days.min()).days
    )
    actual = (
        pdf[days >= horizon_start].groupby(["provincia_nombre", days.dt.date]).size()
    )

    predictions = queries.daily_intake_forecast(spark, medium_dir).collect()
    assert len(predictions) == 28 * len(baseline)
    assert all(
        row.actual_count == actual.get(row[:2], 0) and row.predicted_count >= 0
        for row in predictions
    )
    total_abs_error = sum(
        abs(row.actual_count - row.predicted_count) for row in predictions
    )
    assert total_abs_error <= 0.85 * sum(
        abs(row.actual_count - baseline[row.provincia_nombre]) for row in predictions
    )


def test_forecast_has_no_data_leakage_from_horizon(spark):
    history = [{"received_at": at(days=day)} for day in (0, 0, 1, 2, 30)]
    horizon_spike = [
        {"received_at": at(days=3), "canton": canton}
        for canton in ["17001", "09001"] * 20
    ]
    baseline_df = backtest_intake(registrations(spark, history)).drop("actual_count")
    with_spike_df = backtest_intake(registrations(spark, history + horizon_spike)).drop(
        "actual_count"
    )
    assert baseline_df.count() == 28
    assert_rows_equal(with_spike_df, baseline_df)


def test_oldest_observations_contribute_to_forecast(spark):
    def forecast(early_rows_per_day: int) -> set[float]:
        days = [*range(130)] * early_rows_per_day + [*range(130, 228)]
        df = registrations(spark, [{"received_at": at(days=day)} for day in days])
        return {
            row.predicted_count
            for row in backtest_intake(df, half_life_days=1000).collect()
        }

    assert (forecast(1), forecast(2)) == ({1.0}, {2.0})


def test_models_return_empty_output_for_empty_input(spark, empty_dir):
    df = tables.registrations(spark, empty_dir)
    for model in (
        impute_appraisals,
        impute_classes,
        market_segments,
        price_index,
        backtest_intake,
    ):
        assert model(df).isEmpty()
