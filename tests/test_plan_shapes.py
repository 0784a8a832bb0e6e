"""Tests for the physical plan properties that determine scalability on a cluster."""

import re

import pytest

from claimloom.operators.lookup import (
    lookup_join,
    make_lookup,
    split_by_bloom_filter,
    sparse_left_join,
)
from claimloom.plans.catalog import get_plans
from claimloom.session import BROADCAST_BYTES
from tests.compare import assert_same_rows


@pytest.fixture
def explain(spark, data_dir, capsys):
    def get_physical_plan(name_or_df):
        (
            get_plans()[name_or_df](spark, data_dir)
            if isinstance(name_or_df, str)
            else name_or_df
        ).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def count_operators(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_filters_and_projections_are_pushed_down(explain):
    assert "EqualTo(gnrc_name,Semaglutide)" in explain("slice_filter")
    plan = explain("avg_cost_per_claim")
    assert "EqualTo(is_suppressed," in plan
    assert (
        "ReadSchema: struct<tot_clms:bigint,tot_drug_cst:decimal(18,2),is_suppressed:boolean>"
        in plan
    )


@pytest.mark.parametrize(
    "name", ["top_states_by_cost", "top_types_by_claims", "top_records_by_claims"]
)
def test_top_n_avoids_global_sort(explain, name):
    plan = explain(name)
    assert (
        count_operators(plan, "TakeOrderedAndProject"),
        count_operators(plan, "Sort"),
    ) == (1, 0)


def test_top_n_per_drug_applies_limit_before_shuffle(explain):
    assert re.search(
        r"row_number\(\), 10, Partial", explain("top_prescribers_per_drug")
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_records",
        "compare_slices",
        "profile_nulls",
        "duplicate_count",
        "validation_report",
        "dashboard_cube",
    ],
)
def test_plan_has_single_scan_and_no_python_udfs(explain, name):
    plan = explain(name)
    assert count_operators(plan, "Scan parquet") == 1
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "json_pages_scan",
        "profile_page_schema",
        "page_overlap_audit",
        "extract_completeness",
    ],
)
def test_json_body_is_parsed_once(explain, name):
    assert (
        len(
            re.findall(
                r"^(?:Arguments|Output|Condition).*from_json",
                explain(name),
                re.MULTILINE,
            )
        )
        == 1
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, explain, configure):
    configure(BROADCAST_BYTES, 100_000)
    for width, strategy in ((10, "BroadcastHashJoin"), (10_000, "SortMergeJoin")):
        lookup = make_lookup(
            spark.range(100).selectExpr("id", f"repeat('x', {width}) AS text"), ["id"]
        )
        assert (
            re.search(r"\w+Join", explain(lookup_join(spark.range(1000), lookup)))[0]
            == strategy
        )


def test_sparse_join_shuffles_only_candidate_matches_and_preserves_all_rows(
    spark, any_size
):
    keys = [*range(500), *[7] * 50, None, None]
    values = {7: "hot", 8: "plain", None: "null", 900: "unused"}
    facts_df = spark.createDataFrame([(key,) for key in keys], "id bigint")
    lookup_df = spark.createDataFrame(list(values.items()), "id bigint, value string")
    assert_same_rows(
        sparse_left_join(facts_df, make_lookup(lookup_df, ["id"])),
        [(key, values.get(key)) for key in keys],
    )
    assert_same_rows(
        split_by_bloom_filter(facts_df, lookup_df, ["id"])[0],
        [(key,) for key in keys if key in values],
    )
