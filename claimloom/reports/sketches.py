"""Approximate distinct counts and quantiles, using sketches whose size is bounded regardless of a drug's volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimloom.functions.aggregates import named_exprs
from claimloom.operators.filters import filter_unsuppressed
from claimloom.schema import CLAIMS, COST, DRUG, NPI, YEAR


def build_reach_sketches(records: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Build a HyperLogLog sketch of prescribers per drug and year.

    At the default precision, each sketch uses 8 KB and has a relative error of about 1%.
    """
    # Hash the ID first because the sketch would otherwise ignore empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64({NPI}), {precision_bits:d})"
    return (
        records.filter(f"{NPI} IS NOT NULL")
        .groupBy(DRUG, YEAR)
        .agg(*named_exprs(sketch=sketch_expr))
    )


def estimate_prescriber_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct prescribers from sketches, per drug and year and per drug across all years (null year)."""
    estimate_exprs = named_exprs(
        approx_prescribers="hll_sketch_estimate(hll_union_agg(sketch))"
    )
    return sketches.groupingSets([[DRUG, YEAR], [DRUG]], DRUG, YEAR).agg(
        *estimate_exprs
    )


def volume_quantiles(
    records: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate record-level claim and cost percentiles per drug, with relative rank error at most ``1 / accuracy``."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summary_structs = ", ".join(
        f"""struct('{measure}' AS measure, count({measure}) AS num_values,
            percentile_approx(double({measure}), array({fractions}), {accuracy:d}) AS estimates)"""
        for measure in (CLAIMS, COST)
    )
    return (
        filter_unsuppressed(records)
        .groupBy(DRUG)
        .agg(*named_exprs(summaries=f"array({summary_structs})"))
        .selectExpr(DRUG, "inline(summaries)")
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .withColumn("percentile", lit(list(percentiles))[col("place")])
        .select(DRUG, "measure", "percentile", "num_values", "estimate")
    )
