"""Reports that compare drugs across states, specialties and years.

All windows run on aggregated data, so each partition holds one row per drug, specialty or year, never raw records.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    expr,
    first,
    isnotnull,
    rank,
    row_number,
    when,
)

from claimloom.functions.aggregates import named_exprs
from claimloom.functions.numbers import ratio
from claimloom.operators.filters import (
    filter_non_empty,
    filter_priced,
    filter_unsuppressed,
    filter_with_claims,
    get_years_with_prior_year,
)
from claimloom.schema import DRUG, NPI, SPECIALTY, STATE, YEAR


def _prior_year_value(column: str) -> Column:
    """Return the drug's ``column`` value for the immediately preceding year, or null if that year is missing."""
    return first(column).over(
        Window.partitionBy(DRUG).orderBy(YEAR).rangeBetween(-1, -1)
    )


def top_drugs_per_state(records: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top drugs by cost for each state and year, with their share of its total spending."""
    state_year_window = Window.partitionBy(YEAR, STATE)
    rank_window = state_year_window.orderBy(desc("total_cost"), asc_nulls_last(DRUG))
    return (
        filter_unsuppressed(records)
        .filter("tot_drug_cst IS NOT NULL")
        .groupBy(YEAR, STATE, DRUG)
        .agg(*named_exprs(total_cost="sum(tot_drug_cst)"))
        .withColumns(
            {
                "rank": row_number().over(rank_window),
                "spending": F.sum("total_cost").over(state_year_window),
            }
        )
        .filter(f"rank <= {top_n:d}")
        .select(
            YEAR,
            STATE,
            "rank",
            DRUG,
            "total_cost",
            ratio("total_cost", "spending").alias("cost_share"),
        )
    )


def specialty_drug_affinity(records: DataFrame) -> DataFrame:
    """Compute claim volume and lift per drug and specialty.

    ``lift`` is the drug's share of the specialty's claims divided by its share of all claims.
    """
    claim_totals = (
        filter_with_claims(records)
        .groupBy(DRUG, SPECIALTY)
        .agg(*named_exprs(total_claims="sum(tot_clms)"))
    )
    drug_window = Window.partitionBy(DRUG)
    return (
        claim_totals.withColumn(
            "all_claims", claim_totals.agg(F.sum("total_claims")).scalar()
        )
        .withColumns(
            {
                "type_claims": F.sum("total_claims").over(
                    Window.partitionBy(SPECIALTY)
                ),
                "drug_claims": F.sum("total_claims").over(drug_window),
                "volume_rank": rank().over(drug_window.orderBy(desc("total_claims"))),
            }
        )
        .selectExpr(
            DRUG,
            SPECIALTY,
            "total_claims",
            "total_claims / drug_claims AS share_of_drug",
            "total_claims / type_claims AS share_of_type",
            "(total_claims / type_claims) / (drug_claims / all_claims) AS lift",
            "volume_rank",
        )
    )


def drug_spend_growth(records: DataFrame) -> DataFrame:
    """Compute each drug's annual claims and cost, year-over-year cost growth, and cost rank within the year."""
    cost_rank = rank().over(
        Window.partitionBy(YEAR).orderBy(desc_nulls_last("total_cost"))
    )
    cost_growth = ratio(
        "total_cost - previous_cost", "if(previous_cost > 0, previous_cost, NULL)"
    )
    return (
        filter_unsuppressed(records)
        .groupBy(DRUG, YEAR)
        .agg(*named_exprs(total_claims="sum(tot_clms)", total_cost="sum(tot_drug_cst)"))
        .withColumn("previous_cost", _prior_year_value("total_cost"))
        .withColumns(
            {
                "cost_growth": cost_growth,
                "cost_rank": when(isnotnull("total_cost"), cost_rank),
            }
        )
    )


def spend_growth_factors(records: DataFrame) -> DataFrame:
    """Decompose each drug's cost growth into multiplicative factors: prescribers, claims per prescriber and price."""
    metrics = ("cost", "prescriber", "intensity", "price")
    return (
        filter_non_empty(filter_priced(records), NPI)
        .groupBy(DRUG, YEAR)
        .agg(
            *named_exprs(
                prescriber=f"count(DISTINCT {NPI})",
                claims="sum(tot_clms)",
                cost="double(sum(tot_drug_cst))",
            )
        )
        .selectExpr("*", "claims / prescriber AS intensity", "cost / claims AS price")
        .select(
            DRUG,
            YEAR,
            *[
                (col(name) / _prior_year_value(name)).alias(f"{name}_factor")
                for name in metrics
            ],
        )
        .filter("cost_factor IS NOT NULL")
    )


def volume_growth_by_specialty(records: DataFrame) -> DataFrame:
    """Compute each specialty's contribution to a drug's year-over-year change in claims."""
    stack_years_expr = f"stack(2, {YEAR}, total, 0L, {YEAR} + 1, 0L, total) AS ({YEAR}, claims, previous_claims)"
    return (
        filter_unsuppressed(records)
        .filter("tot_clms IS NOT NULL")
        .groupBy(DRUG, SPECIALTY, YEAR)
        .agg(*named_exprs(total="sum(tot_clms)"))
        .selectExpr(DRUG, SPECIALTY, stack_years_expr)
        .filter(col(YEAR).isin(get_years_with_prior_year(records)))
        .groupBy(DRUG, YEAR, SPECIALTY)
        .agg(*named_exprs(claims="sum(claims)", previous_claims="sum(previous_claims)"))
        .withColumn("claims_change", expr("claims - previous_claims"))
        .withColumn(
            "drug_change", F.sum("claims_change").over(Window.partitionBy(DRUG, YEAR))
        )
        .withColumn("share_of_change", ratio("claims_change", "drug_change"))
        .drop("drug_change")
    )
