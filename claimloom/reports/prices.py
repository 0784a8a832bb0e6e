"""Cost reports: cost-per-claim distributions, outliers, peer benchmarks and potential savings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from claimloom.functions.aggregates import named_exprs
from claimloom.functions.numbers import cost_per_claim, exceeds, ratio
from claimloom.operators.clipping import sigma_clip
from claimloom.operators.filters import (
    filter_non_empty,
    filter_priced,
    filter_unsuppressed,
)
from claimloom.operators.lookup import lookup_join, make_lookup
from claimloom.operators.percentiles import exact_percentiles
from claimloom.schema import (
    BRAND,
    CLAIMS,
    COST,
    DRUG,
    FILLS,
    NPI,
    PRODUCT_YEAR,
    SPECIALTY,
    STATE,
    YEAR,
)

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def _with_cost_per_claim(records: DataFrame) -> DataFrame:
    return filter_priced(records).select(
        NPI, *PRODUCT_YEAR, CLAIMS, COST, cost_per_claim().alias("cost_per_claim")
    )


def cost_per_claim_percentiles(records: DataFrame) -> DataFrame:
    """Return the average cost per claim and its exact record-level percentiles for each drug and year."""
    stats_df = exact_percentiles(
        _with_cost_per_claim(records),
        [DRUG, YEAR],
        "cost_per_claim",
        PERCENTILES,
        sums=[COST, CLAIMS],
    )
    average = ratio(COST, CLAIMS).alias("avg_cost_per_claim")
    return stats_df.select(
        DRUG, YEAR, col("num_values").alias("num_records"), average, *PERCENTILES
    )


def cost_per_claim_outliers(
    records: DataFrame, factor: float = 3.0, min_records: int = 5
) -> DataFrame:
    """Return records whose cost per claim is above ``median * factor`` or below ``median / factor``.

    The exact median is computed per product and year. Groups with fewer than ``min_records`` records are skipped.
    """
    rates_df = _with_cost_per_claim(records)
    median_col = "median_cost_per_claim"
    medians_df = exact_percentiles(
        rates_df, PRODUCT_YEAR, "cost_per_claim", {median_col: 0.5}
    )
    median_lookup = make_lookup(
        medians_df.filter(f"num_values >= {min_records:d}").drop("num_values"),
        PRODUCT_YEAR,
    )
    is_high = exceeds("cost_per_claim", f"{factor} * {median_col}")
    is_low = exceeds(median_col, f"{factor} * cost_per_claim")
    return (
        lookup_join(rates_df, median_lookup)
        .filter(is_high | is_low)
        .withColumn("direction", when(is_high, "high").otherwise("low"))
    )


def trimmed_cost_baseline(records: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Return the mean cost per claim for each product and year, after sigma clipping outliers until convergence."""
    return sigma_clip(
        _with_cost_per_claim(records), PRODUCT_YEAR, "cost_per_claim", num_stddevs
    ).selectExpr(
        *PRODUCT_YEAR,
        "kept AS kept_records",
        "size - kept AS dropped_records",
        "mean AS mean_rate",
        "high AS max_rate",
    )


def peer_cost_benchmark(records: DataFrame) -> DataFrame:
    """Compare each prescriber's yearly cost with the expected cost of the same claims at specialty peers' rates.

    Peer rates are computed by subtracting the prescriber's totals from the peer group's, which avoids a self-join.
    """
    group_keys = (YEAR, DRUG, SPECIALTY)
    eligible_df = filter_non_empty(filter_priced(records), NPI)
    prescriber_totals_df = eligible_df.groupBy(*group_keys, NPI).agg(
        *named_exprs(claims="sum(tot_clms)", cost="sum(tot_drug_cst)")
    )
    group_totals_df = eligible_df.groupBy(*group_keys).agg(
        *named_exprs(cell_claims="sum(tot_clms)", cell_cost="sum(tot_drug_cst)")
    )
    return (
        lookup_join(prescriber_totals_df, make_lookup(group_totals_df, group_keys))
        .filter("cell_claims > claims")
        .groupBy(NPI, YEAR)
        .agg(
            *named_exprs(
                cells="count(*)",
                actual_cost="cast(sum(cost) AS decimal(28,2))",
                expected_cost="sum(claims * (double(cell_cost - cost) / (cell_claims - claims)))",
            )
        )
        .withColumn("cost_ratio", ratio("actual_cost", "expected_cost"))
    )


def unbranded_savings(records: DataFrame) -> DataFrame:
    """Return branded spending per year and state, both actual and capped at the national unbranded cost per fill."""
    eligible_df = filter_non_empty(filter_unsuppressed(records), BRAND, DRUG).filter(
        f"{FILLS} > 0 AND {COST} > 0"
    )
    unbranded_df = eligible_df.filter(f"{BRAND} = {DRUG}")
    rates_df = unbranded_df.groupBy(DRUG, YEAR).agg(
        ratio(f"sum({COST})", f"sum({FILLS})").alias("rate")
    )
    branded_df = eligible_df.filter(f"{BRAND} <> {DRUG}").select(
        DRUG, YEAR, STATE, FILLS, COST
    )
    return (
        lookup_join(branded_df, make_lookup(rates_df, [DRUG, YEAR]))
        .groupBy(YEAR, STATE)
        .agg(
            *named_exprs(
                branded_records="count(*)",
                branded_cost=f"sum({COST})",
                cost_if_unbranded=f"sum(least(double({COST}), double({FILLS}) * rate))",
            )
        )
    )
