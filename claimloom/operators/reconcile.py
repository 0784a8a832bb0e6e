"""Reconciliation of two sets of cleaned records.

The two sides are unioned and aggregated rather than joined, so null keys match without special handling and
duplicate rows are counted before the shuffle.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from claimloom.functions.aggregates import named_exprs
from claimloom.functions.text import quoted
from claimloom.operators.cleaning import clean
from claimloom.operators.filters import get_release_years
from claimloom.schema import BRAND, CLAIMS, COST, DRUG, NPI, STATE, SUPPRESSED, YEAR
from claimloom.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

_SIDES = {"source": "is_source", "target": "NOT is_source"}
_METRICS = {
    "row_count": "count_if({side})",
    "total_claims": "sum(tot_clms) FILTER (WHERE {side} AND NOT is_suppressed)",
    "total_drug_cost": "sum(tot_drug_cst) FILTER (WHERE {side} AND NOT is_suppressed)",
}


def _union_sides(source: DataFrame, target: DataFrame, *columns: str) -> DataFrame:
    return source.selectExpr(*columns, "true AS is_source").union(
        target.selectExpr(*columns, "false")
    )


def compare_totals(
    source: DataFrame, target: DataFrame, by: str = STATE, scope: str = "state"
) -> DataFrame:
    """Compare source and target row counts, claims and cost, overall (scope ``all``) and per value of ``by``."""
    aggregates = {
        f"{side}_{metric}": sql.format(side=condition)
        for side, condition in _SIDES.items()
        for metric, sql in _METRICS.items()
    }
    combined = _union_sides(source, target, by, CLAIMS, COST, SUPPRESSED)
    group_totals = combined.groupBy(by).agg(*named_exprs(**aggregates))
    # A rollup of empty input has no grand total row, so union in an empty aggregate to guarantee one.
    empty_totals = combined.limit(0).agg(*named_exprs(**{by: "NULL"}, **aggregates))
    stack_args = ", ".join(
        f"'{metric}', cast(source_{metric} AS decimal(28,2)), cast(target_{metric} AS decimal(28,2))"
        for metric in _METRICS
    )
    return (
        group_totals.union(empty_totals)
        .rollup(by)
        .agg(
            *named_exprs(
                scope=f"if(grouping({by}) = 1, 'all', '{scope}')",
                **{name: f"sum({name})" for name in aggregates},
            )
        )
        .filter("scope = 'all' OR source_row_count + target_row_count > 0")
        .selectExpr(
            "scope",
            by,
            f"stack({len(_METRICS)}, {stack_args}) AS (metric, source_value, target_value)",
        )
        .withColumn("matches", expr("source_value <=> target_value"))
    )


def reconcile_totals(
    source: DataFrame, target: DataFrame, by: str = STATE, scope: str = "state"
) -> DataFrame:
    """Run :func:`compare_totals` eagerly and log a warning if any total differs. A mismatch does not raise."""
    comparison, metrics = materialize_with_metrics(
        compare_totals(source, target, by, scope), mismatches="count_if(NOT matches)"
    )
    if metrics["mismatches"]:
        log.warning(
            "%(mismatches)d of %(row_count)d totals differ between the extract and the table",
            metrics,
        )
    return comparison


def count_row_occurrences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return each distinct row from either side with its ``source_copies`` and ``target_copies`` counts."""
    columns = [quoted(column) for column in source.columns]
    counts = {
        f"{side}_copies": f"count_if({condition})" for side, condition in _SIDES.items()
    }
    return (
        _union_sides(source, target, *columns)
        .groupBy(*columns)
        .agg(*named_exprs(**counts))
    )


def reconcile_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between source and target."""
    return count_row_occurrences(source, target).filter(
        "source_copies <> target_copies"
    )


def release_diff(loaded: DataFrame, restated_raw: DataFrame) -> DataFrame:
    """Count the prescriber-brand keys that a raw release would add, remove, change or keep, per year and drug."""
    is_common_year = col(YEAR).isin(
        sorted(set(get_release_years(loaded)) & set(get_release_years(restated_raw)))
    )
    keys = (YEAR, DRUG, NPI, BRAND)
    claims_sql = _METRICS["total_claims"]
    return (
        _union_sides(
            clean(restated_raw.filter(is_common_year)),
            loaded.filter(is_common_year),
            *keys,
            CLAIMS,
            SUPPRESSED,
        )
        .groupBy(*keys)
        .agg(
            *named_exprs(
                in_old="max(NOT is_source)",
                in_new="max(is_source)",
                old=claims_sql.format(side="NOT is_source"),
                new=claims_sql.format(side="is_source"),
            )
        )
        .groupBy(YEAR, DRUG)
        .agg(
            *named_exprs(
                keys_added="count_if(NOT in_old)",
                keys_removed="count_if(NOT in_new)",
                keys_changed="count_if(in_old AND in_new AND NOT old <=> new)",
                keys_same="count_if(in_old AND in_new AND old <=> new)",
                old_claims="sum(old)",
                new_claims="sum(new)",
            )
        )
    )
