"""Post-load validation checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, expr, row_number

from claimloom.functions.aggregates import named_exprs, unsuppressed_totals
from claimloom.functions.numbers import rounded_ratio
from claimloom.schema import SPECIALTY, STATE

TOP_GROUPS = 5

# The values of grouping_id() over state and specialty.
_PER_STATE, _PER_SPECIALTY, _WHOLE_TABLE = 1, 2, 3

# Maps each grouping level to its checks, and each check to the metrics it reports.
_CHECKS = {
    _WHOLE_TABLE: {
        "row_count": ["row_count"],
        "suppressed_pct": ["pct_suppressed"],
        "total_cost_and_claims": ["total_drug_cost", "total_claims"],
        "expected_row_count": ["expected", "matches"],
    },
    _PER_STATE: {
        f"top_{TOP_GROUPS}_prescriber_states_by_cost": ["total_cost", "num_records"]
    },
    _PER_SPECIALTY: {
        f"top_{TOP_GROUPS}_prescriber_types_by_claims": ["total_claims", "num_records"]
    },
}


def check_row_count(table: DataFrame, expected_rows: int) -> DataFrame:
    """Return a single row with the ``expected`` and ``actual`` row counts and whether they match."""
    expected = f"{expected_rows:d}L"
    return table.agg(
        *named_exprs(
            expected=expected, actual="count(*)", matches=f"count(*) = {expected}"
        )
    )


def validation_report(table: DataFrame, expected_rows: int) -> DataFrame:
    """Report row count, percent suppressed, totals, top states and specialties, and the row-count check in one scan."""
    aggregates = [*named_exprs(row_count="count(*)"), *unsuppressed_totals()]
    subtotals = table.groupBy(STATE, SPECIALTY).agg(*aggregates)
    # Grouping sets over empty input have no grand total row, so union in an empty aggregate to guarantee one.
    empty_totals = table.limit(0).agg(
        *named_exprs(**{STATE: "NULL", SPECIALTY: "NULL"}), *aggregates
    )
    sums = {
        name: f"sum({name})"
        for name in ("row_count", "suppressed_rows", "total_claims", "total_cost")
    }
    group_totals = (
        subtotals.union(empty_totals)
        .groupingSets([[STATE], [SPECIALTY], []], STATE, SPECIALTY)
        .agg(*named_exprs(level="grouping_id()", **sums))
        .selectExpr(
            "*",
            f"coalesce({STATE}, {SPECIALTY}) AS group_key",
            "row_count - suppressed_rows AS num_records",
        )
        .filter(f"level = {_WHOLE_TABLE} OR num_records > 0")
    )

    rank_metric = expr(f"if(level = {_PER_STATE}, total_cost, total_claims)")
    rank_window = Window.partitionBy("level").orderBy(
        rank_metric.desc_nulls_last(), asc_nulls_last("group_key")
    )
    top_groups = group_totals.withColumn(
        "place", row_number().over(rank_window)
    ).filter(f"place <= {TOP_GROUPS}")
    return (
        top_groups.select(
            "*",
            rounded_ratio("100 * suppressed_rows", "row_count").alias("pct_suppressed"),
            *named_exprs(
                total_drug_cost="total_cost",
                expected=f"{expected_rows:d}L",
                matches=f"int(row_count = {expected_rows:d})",
            ),
        )
        .selectExpr(
            "group_key",
            f"if(level = {_WHOLE_TABLE}, NULL, place) AS rank",
            f"inline({_metrics_sql()})",
        )
        .select("check_name", "group_key", "metric", "rank", "value")
    )


def _metrics_sql() -> str:
    """Build the SQL for the array of (check_name, metric, value) structs reported at each grouping ``level``."""
    branches = []
    for level, checks in _CHECKS.items():
        entries = ", ".join(
            f"struct('{check}' AS check_name, '{metric}' AS metric, cast({metric} AS decimal(28,2)) AS value)"
            for check, metrics in checks.items()
            for metric in metrics
        )
        branches.append(f"WHEN {level} THEN array({entries})")
    return f"CASE level {' '.join(branches)} END"
