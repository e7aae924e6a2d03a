"""Tests that compare approximate queries and samples with exact results."""

from collections import Counter, defaultdict
from math import ceil

import pytest

from rodante.estimates import queries
from rodante.estimates.sampling import draw_audit_sample
from rodante.registry import sql, tables
from rodante.registry.fields import TECHNOLOGY_FIELDS, VEHICLE_FIELDS
from tests.support import assert_rows_equal, run_sql


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(data_dir):
    return run_sql(f"FROM {sql.REGISTRATIONS} ORDER BY row_ord", data_dir).to_pylist()


def assert_near(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(3, 0.05 * exact)


def test_dimension_sizes(spark, data_dir, rows):
    dimension_keys = {
        "vehiculo": VEHICLE_FIELDS,
        "tecnologia": TECHNOLOGY_FIELDS,
        "ubicacion": ["canton_raw"],
        "registro": ["record_code"],
    }
    members = defaultdict(set)
    for row in rows:
        for name, key_columns in dimension_keys.items():
            monthly_members = members[name, row["received_at"].date().replace(day=1)]
            if name != "registro" or row["record_code"]:
                monthly_members.add(tuple(row[column] for column in key_columns))

    estimates = queries.approx_dimension_sizes(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(members)
    for name, month, monthly_count, cumulative_count in estimates:
        assert_near(monthly_count, len(members[name, month]))
        members_to_date = [
            monthly_members
            for (dimension, start), monthly_members in members.items()
            if dimension == name and start <= month
        ]
        assert_near(cumulative_count, len(set().union(*members_to_date)))


def test_rolling_active_models(spark, data_dir, rows):
    models = defaultdict(set)
    for row in rows:
        if row["marca"] and row["modelo"]:
            models[row["provincia_nombre"], row["received_at"].toordinal()].add(
                (row["marca"], row["modelo"])
            )

    estimates = queries.approx_rolling_active_models(spark, data_dir).collect()
    assert sorted(
        (province, day.toordinal()) for province, day, _ in estimates
    ) == sorted(models)
    for province, day, active_count in estimates:
        window_models = [
            models.get((province, day.toordinal() - offset), set())
            for offset in range(30)
        ]
        assert_near(active_count, len(set().union(*window_models)))


def test_appraisal_quantiles(spark, data_dir, rows):
    values = defaultdict(list)
    for row in rows:
        if (row["avaluo"] or 0) > 0:
            values[row["provincia_nombre"]].append(row["avaluo"])
            values["TOTAL"].append(row["avaluo"])

    estimates = queries.approx_appraisal_quantiles(spark, data_dir).collect()
    assert len(estimates) == 6 * len(values)
    for group, percentile, count, value in estimates:
        below_count = sum(other < value for other in values[group])
        equal_count = values[group].count(value)
        rank_tolerance = 0.005 * count + 1
        assert count == len(values[group]) and equal_count
        assert (
            below_count + 1 - rank_tolerance
            <= percentile / 100 * count
            <= below_count + equal_count + rank_tolerance
        )


def test_frequent_values(spark, data_dir, rows):
    cells_sql = sql.cells("registrations", ["categoria", "marca", "modelo", "canton"])
    cleaned = run_sql(
        f"SELECT field_name, {sql.cleaned('stored')} AS v FROM {cells_sql} WHERE v <> ''",
        data_dir,
    )
    exact_counts = Counter((row["field_name"], row["v"]) for row in cleaned.to_pylist())

    estimates = {
        (name, value): count
        for name, value, count in queries.approx_frequent_values(
            spark, data_dir
        ).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.005 * len(rows) >= abs(estimate - exact_counts[key])
        )


def test_sample_has_exact_stratum_sizes_and_uniform_distribution(spark, data_dir, rows):
    population = Counter(row["provincia_nombre"] for row in rows)
    positions = {row["row_ord"]: index for index, row in enumerate(rows)}
    sample = queries.stratified_audit_sample(spark, data_dir).collect()

    assert len({row.row_ord for row in sample}) == len(sample)
    assert Counter(row.provincia_nombre for row in sample) == {
        name: ceil(n / 50) for name, n in population.items()
    }
    assert all(
        rows[positions[row.row_ord]]["provincia_nombre"] == row.provincia_nombre
        for row in sample
    )
    assert sum(row.sample_weight for row in sample) == pytest.approx(len(rows))
    if len(sample) >= 400:
        quartile_counts = Counter(
            4 * positions[row.row_ord] // len(rows) for row in sample
        )
        assert all(
            0.15 <= quartile_counts[quartile] / len(sample) <= 0.35
            for quartile in range(4)
        )


def test_sample_is_independent_of_partitioning(spark, either_plan, small_dir):
    source_df = tables.registrations(spark, small_dir)
    assert_rows_equal(
        draw_audit_sample(source_df.repartition(7, "marca")),
        draw_audit_sample(source_df),
    )
