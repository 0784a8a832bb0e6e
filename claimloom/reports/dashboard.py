"""Aggregations for the per-drug dashboard."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from claimloom.functions.aggregates import named_exprs, record_totals
from claimloom.functions.numbers import ratio
from claimloom.operators.filters import filter_unsuppressed
from claimloom.schema import BRAND, DRUG, NPI, SPECIALTY, STATE

# Maps each chart name to the column that labels its bars.
CHARTS = {
    "cost_by_state": STATE,
    "claims_by_type": SPECIALTY,
    "brand_claim_share": BRAND,
}
FILTERS = (STATE, SPECIALTY, BRAND)


def chart_data(records: DataFrame) -> DataFrame:
    """Compute record count, claims, cost and percentage of the drug's claims per drug, chart and label in one scan."""
    when_clauses = " ".join(
        f"WHEN grouping({column}) = 0 THEN '{name}'" for name, column in CHARTS.items()
    )
    return (
        filter_unsuppressed(records)
        .groupingSets([[DRUG, column] for column in FILTERS], DRUG, *FILTERS)
        .agg(
            *named_exprs(
                chart=f"CASE {when_clauses} END",
                label=f"coalesce({', '.join(FILTERS)})",
            ),
            *record_totals(),
        )
        .withColumn(
            "drug_claims", F.sum("total_claims").over(Window.partitionBy(DRUG, "chart"))
        )
        .withColumn("pct_claims", ratio("100D * total_claims", "drug_claims"))
        .drop(*FILTERS, "drug_claims")
    )


def dashboard_cube(records: DataFrame) -> DataFrame:
    """Compute per-drug totals and exact distinct prescriber counts for a cube over state, specialty and brand.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (state = 4, specialty = 2, brand = 1), which distinguishes
    a subtotal from a null in the data.
    """
    sum_exprs = {
        name: f"sum({name})" for name in ("num_records", "total_claims", "total_cost")
    }
    cells_per_prescriber = count("*").over(Window.partitionBy(DRUG, NPI))
    # Most prescribers appear in only one cube cell per drug, so their counts are additive. Keep the NPI only for
    # the rest, so that only they are expanded across the eight grouping sets for the distinct count.
    cells = (
        filter_unsuppressed(records)
        .groupBy(DRUG, *FILTERS, NPI)
        .agg(*record_totals())
        .withColumn("spread_npi", when(cells_per_prescriber > 1, col(NPI)))
        .groupBy(DRUG, *FILTERS, "spread_npi")
        .agg(*named_exprs(confined=f"count({NPI}) - count(spread_npi)", **sum_exprs))
    )
    grouping_sets = [
        [DRUG, *dimensions]
        for size in range(len(FILTERS) + 1)
        for dimensions in combinations(FILTERS, size)
    ]
    return (
        cells.groupingSets(grouping_sets, DRUG, *FILTERS)
        .agg(
            *named_exprs(
                rolled_up="int(grouping_id())",
                prescribers="sum(confined) + count(DISTINCT spread_npi)",
                **sum_exprs,
            )
        )
        .withColumn("total_cost", col("total_cost").cast("decimal(28,2)"))
        .select(
            DRUG,
            "rolled_up",
            *FILTERS,
            "num_records",
            "prescribers",
            "total_claims",
            "total_cost",
        )
    )
