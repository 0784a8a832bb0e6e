"""Compare each named plan with its reference SQL on standard, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimloom.errors import EmptyExtractError
from claimloom.plans.catalog import get_plans
from claimloom.plans.sql import has_statement, statement
from claimloom.session import session_settings
from tests.compare import assert_matches_sql
from tests.conftest import FORCE_SHUFFLE_SETTINGS

PLANS = get_plans()
PLANS_WITH_STATEMENT = [name for name in PLANS if has_statement(name)]
PLANS_REQUIRING_RECORDS = [
    "require_non_empty",
    "extract_clean_job",
    "end_to_end_job",
    "open_schema_load_job",
]


def run_selected_plans(request, spark, input_dir):
    """Run the plans whose tests use the calling fixture and return their futures, keyed by plan name.

    The plans run concurrently because each spends most of its time waiting.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda plan: plan(spark, input_dir).toArrow(), PLANS[name]
            )
            for name in names
        }


@pytest.fixture(scope="module")
def usual_results(request, spark, data_dir):
    return run_selected_plans(request, spark, data_dir)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    with session_settings(
        spark, FORCE_SHUFFLE_SETTINGS | {"spark.sql.session.timeZone": "Asia/Kathmandu"}
    ):
        return run_selected_plans(request, spark, odd_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_selected_plans(request, spark, empty_dir)


@pytest.mark.parametrize("name", PLANS_WITH_STATEMENT)
def test_plan_matches_sql(usual_results, data_dir, name):
    assert_matches_sql(usual_results[name].result(), data_dir, statement(name))


@pytest.mark.parametrize("name", PLANS_WITH_STATEMENT)
def test_plan_matches_sql_on_edge_cases_with_forced_shuffle(odd_results, odd_dir, name):
    assert_matches_sql(odd_results[name].result(), odd_dir, statement(name))


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(empty_results, empty_dir, name):
    if name in PLANS_REQUIRING_RECORDS:
        assert isinstance(empty_results[name].exception(), EmptyExtractError)
    elif name in PLANS_WITH_STATEMENT:
        assert_matches_sql(empty_results[name].result(), empty_dir, statement(name))
    else:
        assert empty_results[name].result().num_rows == 0
