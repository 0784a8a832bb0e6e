"""Reports that account for values the source suppresses for privacy."""

from pyspark.sql import Column, DataFrame

from claimloom.functions.aggregates import named_exprs
from claimloom.functions.numbers import ratio
from claimloom.operators.filters import filter_unsuppressed
from claimloom.schema import (
    CLAIMS,
    COST,
    DRUG,
    MAX_SUPPRESSED_COUNT,
    SENIOR_CLAIMS,
    SENIOR_COST,
    MIN_SUPPRESSED_COUNT,
    STATE,
    YEAR,
)


def senior_share(records: DataFrame) -> DataFrame:
    """Return the share of claims and cost for patients aged 65 or older, per drug and year.

    Each share uses only records where neither the senior value nor the total is suppressed.
    """
    return (
        filter_unsuppressed(records)
        .groupBy(DRUG, YEAR)
        .agg(
            *named_exprs(
                num_records="count(*)",
                hidden_records=f"count_if({SENIOR_CLAIMS} IS NULL)",
            ),
            _unsuppressed_share(SENIOR_CLAIMS, CLAIMS).alias("senior_claim_share"),
            _unsuppressed_share(SENIOR_COST, COST).alias("senior_cost_share"),
        )
    )


def _unsuppressed_share(subset_col: str, total_col: str) -> Column:
    return ratio(
        f"sum({subset_col}) FILTER (WHERE {total_col} IS NOT NULL)",
        f"sum({total_col}) FILTER (WHERE {subset_col} IS NOT NULL)",
    )


def suppression_bounds(records: DataFrame) -> DataFrame:
    """Return bounds on the true claim count, and the cost excluded from reports by suppression, per drug and state."""
    suppressed_count = "count_if(is_suppressed)"
    reported_claims = "coalesce(sum(tot_clms) FILTER (WHERE NOT is_suppressed), 0)"
    return records.groupBy(DRUG, STATE).agg(
        *named_exprs(
            num_records="count(*)",
            suppressed_rows=suppressed_count,
            reported_claims=reported_claims,
            claims_low=f"{reported_claims} + {MIN_SUPPRESSED_COUNT} * {suppressed_count}",
            claims_high=f"{reported_claims} + {MAX_SUPPRESSED_COUNT} * {suppressed_count}",
            reported_cost="coalesce(sum(tot_drug_cst) FILTER (WHERE NOT is_suppressed), 0)",
            excluded_cost="coalesce(sum(tot_drug_cst) FILTER (WHERE is_suppressed), 0)",
        )
    )
