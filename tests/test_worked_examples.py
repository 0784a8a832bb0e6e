"""Compare reports on small synthetic datasets with hand-calculated results."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimloom.plans.catalog import get_plans
from claimloom.schema import RAW_RECORDS, SENIOR_CLAIMS
from tests.compare import assert_same_rows, collect_rows
from tests.odd_tables import write_tables
from tests.rows import (
    START,
    to_arrow_table,
    make_raw_record,
    make_revision,
    make_staged_record,
)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: get_plans()[name](
        spark, str(write_tables(tmp_path, tables))
    )


def test_source_sample_returns_ten_distinct_rows_with_all_columns(report):
    source_records = [
        make_raw_record(npi=str(i), drug=f"drug {i}", claims=" 7 ") for i in range(30)
    ]
    sample_df = report("source_sample", source_records=source_records)
    rows = collect_rows(sample_df)
    assert sample_df.columns == RAW_RECORDS.names
    assert len(set(rows)) == len(rows) == 10 and set(rows) <= set(
        collect_rows(to_arrow_table(source_records, RAW_RECORDS))
    )


def test_schema_profile_includes_undeclared_columns(spark, tmp_path):
    source_table = to_arrow_table([make_raw_record()], RAW_RECORDS).append_column(
        "new_sprsn_flag", pa.array([1])
    )
    pq.write_table(source_table, tmp_path / "source_records.parquet")
    profile_df = get_plans()["profile_schema"](spark, str(tmp_path))
    assert collect_rows(profile_df)[-1] == ("new_sprsn_flag", 22, "bigint", True, 1, 22)


def test_top_records_are_ordered_by_claims_then_npi_with_nulls_last(report):
    high_volume = [("9", 900), ("1", 500), ("2", 500), (None, 500), ("9", 400)]
    low_volume = [(f"small {claims}", claims) for claims in range(30, 20, -1)]
    records = [
        make_staged_record(npi=npi, claims=claims)
        for npi, claims in reversed(high_volume + low_volume)
    ]
    top_df = report(
        "top_records_by_claims",
        staged_records=[*records, make_staged_record(claims=999, is_suppressed=True)],
    )
    assert [(row[0], row[3]) for row in top_df.collect()] == high_volume + low_volume[
        :5
    ]


def test_concentration(report):
    claims = [
        ("1", 10),
        ("2", 20),
        ("3", 30),
        ("4", 15),
        ("4", 25),
        ("", 99),
        ("5", None),
    ]
    result_df = report(
        "prescriber_concentration",
        staged_records=[make_staged_record(npi=npi, claims=n) for npi, n in claims],
    )
    # The six pairwise differences for the Gini coefficient are 10, 20, 30, 10, 20 and 10.
    assert_same_rows(
        result_df, [("DRUGX", 2021, 4, 100, 0.4, 2, 2 * 100 / (2 * 4 * 100))]
    )


def test_retention(report):
    years_by_npi = {
        "stays": [2019, 2020, 2021],
        "returns": [2019, 2021],
        "leaves": [2020],
        "joins": [2021, 2021],
    }
    records = [
        make_staged_record(npi=npi, year=year, claims=None)
        for npi in years_by_npi
        for year in years_by_npi[npi]
    ]
    expected = [("DRUGX", 2020, 1, 0, 1, 1), ("DRUGX", 2021, 1, 1, 1, 1)]
    assert_same_rows(report("prescriber_retention", staged_records=records), expected)


def test_brand_switching(report):
    brand_claims = [
        *[("loyal", 2020, "A", 20), ("loyal", 2021, "A", 20)],
        *[("tied", 2020, "B", 20), ("tied", 2020, "A", 20), ("tied", 2021, "B", 20)],
        *[
            ("summed", 2020, "A", 20),
            ("summed", 2021, "A", 30),
            ("summed", 2021, "B", 20),
            ("summed", 2021, "B", 20),
        ],
        *[("paused", 2019, "B", 20), ("paused", 2021, "A", 20)],
    ]
    records = [
        make_staged_record(npi=npi, year=year, brand=brand, claims=claims)
        for npi, year, brand, claims in brand_claims
    ]
    expected = [
        ("DRUGX", 2021, "A", "A", 1, 1 / 3),
        ("DRUGX", 2021, "A", "B", 2, 2 / 3),
    ]
    assert_same_rows(report("brand_switching", staged_records=records), expected)


def test_peer_benchmark(report):
    costs = [("1", 10, 100), ("2", 20, 100), ("3", 30, 300)]
    records = [
        make_staged_record(npi=npi, claims=claims, cost=cost)
        for npi, claims, cost in costs
    ] + [make_staged_record(drug="ALONE")]
    # The leave-one-out peer costs per claim are 400 / 50, 400 / 40 and 200 / 30.
    expected = [
        ("1", 2021, 1, 100, 80.0, 1.25),
        ("2", 2021, 1, 100, 200.0, 0.5),
        ("3", 2021, 1, 300, 200.0, 1.5),
    ]
    assert_same_rows(report("peer_cost_benchmark", staged_records=records), expected)


def test_cube(report):
    records = [
        make_staged_record(claims=20, cost=5),
        make_staged_record(state=None, claims=30, cost=None),
        make_staged_record(claims=None),
    ]
    by_state = [
        (0, "MD", 1, 1, 20, 5),
        (0, None, 1, 1, 30, None),
        (4, None, 2, 1, 50, 5),
    ]
    other_dims = [
        (0, "Family", "ALPHA"),
        (1, "Family", None),
        (2, None, "ALPHA"),
        (3, None, None),
    ]
    expected = [
        ("DRUGX", state_mask + dims_mask, state, *dims, *totals)
        for state_mask, state, *totals in by_state
        for dims_mask, *dims in other_dims
    ]
    assert_same_rows(report("dashboard_cube", staged_records=records), expected)


def test_release_diff(report):
    old_records = [
        make_staged_record(npi="same"),
        make_staged_record(npi="doubled"),
        make_staged_record(npi="doubled"),
        make_staged_record(npi="gone"),
        make_staged_record(year=2019),
    ]
    new_records = [
        make_raw_record(npi="same"),
        make_raw_record(npi="same", claims="20.0"),
        make_raw_record(npi="doubled"),
        make_raw_record(npi="new", claims=""),
    ]
    result_df = report(
        "release_diff",
        staged_records=old_records,
        source_records=[*new_records, make_raw_record(year=2022)],
    )
    assert_same_rows(result_df, [(2021, "DRUGX", 1, 1, 1, 1, 80, 40)])


def test_revision_impact(report):
    records = [
        make_staged_record(npi="replaced"),
        make_staged_record(npi="replaced"),
        make_staged_record(npi="withdrawn"),
        make_staged_record(npi="untouched"),
    ]
    revisions = [
        make_revision(1, hour=2, npi="replaced", claims="55", cost="150"),
        make_revision(2, hour=1, npi="replaced", claims="999"),
        make_revision(3, hour=1, npi="withdrawn", withdrawn=True),
        make_revision(4, hour=1, npi="absent", withdrawn=True),
        make_revision(5, hour=1, npi="added", claims="12", cost="7"),
    ]
    result_df = report(
        "revision_impact", staged_records=records, record_revisions=revisions
    )
    assert_same_rows(
        result_df, [(2021, "DRUGX", 1, 1, 1, 55 - 40 - 20 + 12, 150 - 200 - 100 + 7)]
    )


def test_revision_timeline(report):
    revisions = [
        make_revision(1, hour=5),
        make_revision(3, hour=2),
        make_revision(2, hour=2),
        make_revision(4, hour=3, npi="other"),
    ]
    timeline_df = report(
        "revision_timeline",
        record_revisions=[*revisions, *revisions, make_revision(5, hour=9, npi="")],
    )
    hour = timedelta(hours=1)
    expected = [
        (2, 3, START + 2 * hour),
        (3, 1, START + 5 * hour),
        (1, None, None),
        (4, None, None),
    ]
    assert_same_rows(
        timeline_df.select("revision_id", "superseded_by", "superseded_at"), expected
    )


def test_flag_audit(report):
    cases = [
        ("", "15"),
        *[("*", ""), ("#", None)],
        *[(None, ""), ("", "junk"), ("?", None)],
        *[("*", "4")] * 4,
    ]
    source_records = [
        make_raw_record(ge65_sprsn_flag=flag, ge65_tot_clms=claims)
        for flag, claims in cases
    ]
    audit_df = report("suppression_flag_audit", source_records=source_records)
    assert (2021, SENIOR_CLAIMS, 1, 2, 3, 4) in collect_rows(audit_df)
