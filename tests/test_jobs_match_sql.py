"""Compare each job that has a reference SQL query with that query's result in DuckDB."""

import importlib
import importlib.util

import pytest

from rodante.catalog import jobs
from tests.support import (
    TINY_LIMITS_CONF,
    assert_matches_sql,
    checks_in_background,
    get_formatted_plan,
)

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_reference_sql(name: str) -> str | None:
    module = jobs()[name].__module__.rpartition(".")[0] + ".sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), name.upper(), None
    )


@pytest.fixture(scope="module")
def outcome(request, spark, small_dir, awkward_dir, empty_dir):
    distributed_session = spark.newSession()
    for key, value in TINY_LIMITS_CONF.items():
        distributed_session.conf.set(key, value)
    cases = {
        "sample": (spark, small_dir),
        "awkward": (distributed_session, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def check_job(name: str, data: str) -> None:
        session, data_dir = cases[data]
        result_df = jobs()[name](session, data_dir)
        assert not [
            operator
            for operator in UNSCALABLE_OPERATORS
            if operator in get_formatted_plan(result_df)
        ]
        assert_matches_sql(result_df, get_reference_sql(name), data_dir)

    with checks_in_background(request, check_job) as wait:
        yield wait


@pytest.mark.parametrize("name", [name for name in jobs() if get_reference_sql(name)])
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(outcome, name, data):
    outcome(name=name, data=data)
