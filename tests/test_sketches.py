"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from claimloom.plans import reports
from claimloom.schema import CLAIMS, COST, DRUG, NPI, YEAR
from claimloom.sources.tables import read_table
from tests.compare import collect_rows


@pytest.fixture(params=["usual", "odd"])
def folder(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def test_approx_prescriber_reach_is_within_tolerance_per_year_and_overall(
    spark, folder
):
    prescribers = defaultdict(set)
    staged_df = read_table(spark, folder, "staged_records").dropna(subset=NPI)
    for drug, year, npi in collect_rows(staged_df.select(DRUG, YEAR, NPI)):
        prescribers[drug, year].add(npi)
        prescribers[drug, None].add(npi)

    estimates = collect_rows(reports.approx_prescriber_reach(spark, folder))
    assert len(estimates) == len(prescribers)
    for drug, year, estimate in estimates:
        assert estimate == pytest.approx(len(prescribers[drug, year]), rel=0.04)


def test_approx_volume_quantiles_are_observed_values_within_rank_tolerance(
    spark, folder
):
    values = defaultdict(list)
    for drug, *measures in collect_rows(
        reports.exclude_suppressed(spark, folder).select(DRUG, CLAIMS, COST)
    ):
        for measure, value in zip((CLAIMS, COST), measures):
            if value is not None:
                values[drug, measure].append(float(value))

    estimates = collect_rows(reports.approx_volume_quantiles(spark, folder))
    assert len(estimates) == 5 * len(values)
    for drug, measure, percentile, count, estimate in estimates:
        sorted_values = sorted(values[drug, measure])
        assert count == len(sorted_values) and estimate in sorted_values
        assert (
            bisect_left(sorted_values, estimate)
            <= (percentile / 100 + 0.002) * count + 1
        )
        assert (
            bisect_right(sorted_values, estimate)
            >= (percentile / 100 - 0.002) * count - 1
        )
