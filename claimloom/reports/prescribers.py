"""Prescriber activity, volume and trend reports. Records without a prescriber ID are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, first, row_number

from claimloom.functions.aggregates import named_exprs, unsuppressed_totals
from claimloom.functions.numbers import ratio
from claimloom.operators.filters import (
    filter_non_empty,
    filter_with_claims,
    get_years_with_prior_year,
)
from claimloom.operators.ranking import with_running_total
from claimloom.schema import BRAND, DRUG, NPI, SPECIALTY, STATE, YEAR


def prescriber_summary(records: DataFrame) -> DataFrame:
    """Return record and drug counts, total claims, total cost and the highest-cost drug per prescriber and year."""
    cost_sort_key = (
        f"if({DRUG} IS NULL OR total_cost IS NULL, NULL, struct(-total_cost, {DRUG}))"
    )
    return (
        filter_non_empty(records, NPI)
        .groupBy(NPI, YEAR, DRUG)
        .agg(*named_exprs(num_records="count(*)"), *unsuppressed_totals())
        .groupBy(NPI, YEAR)
        .agg(
            *named_exprs(
                num_records="sum(num_records)",
                suppressed_rows="sum(suppressed_rows)",
                drugs=f"count({DRUG})",
                total_claims="sum(total_claims)",
                total_cost="cast(sum(total_cost) AS decimal(28,2))",
                top_drug=f"min({cost_sort_key}).{DRUG}",
            )
        )
    )


def prescriber_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each prescriber's most frequent (state, specialty) pair per year.

    Each row covers a range of consecutive years with the same pair.
    """
    mode_expr = f"min(struct(-count, {STATE} IS NULL, {STATE}, {SPECIALTY} IS NULL, {SPECIALTY}))"
    # Gaps and islands: within a version, year minus row number is constant only across consecutive years.
    island_id = col(YEAR) - row_number().over(
        Window.partitionBy(NPI, STATE, SPECIALTY).orderBy(YEAR)
    )
    latest_year = records.agg(F.max(YEAR)).scalar()
    return (
        filter_non_empty(records, NPI)
        .groupBy(NPI, YEAR, STATE, SPECIALTY)
        .count()
        .groupBy(NPI, YEAR)
        .agg(*named_exprs(version=mode_expr))
        .select(NPI, YEAR, f"version.{STATE}", f"version.{SPECIALTY}")
        .withColumn("stretch", island_id)
        .groupBy(NPI, STATE, SPECIALTY, "stretch")
        .agg(*named_exprs(from_year=f"min({YEAR})", to_year=f"max({YEAR})"))
        .select(
            NPI,
            "from_year",
            "to_year",
            STATE,
            SPECIALTY,
            (col("to_year") == latest_year).alias("is_current"),
        )
    )


def top_prescribers_per_drug(records: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` prescribers by claims for each drug, with their share of its claims."""
    eligible_df = filter_non_empty(filter_with_claims(records), NPI)
    drug_window = Window.partitionBy(DRUG)
    # Keep the rank as the only expression over this window so Spark applies the top-N limit before shuffling by drug.
    top_prescribers_df = (
        eligible_df.groupBy(DRUG, NPI)
        .agg(*named_exprs(total_claims="sum(tot_clms)", total_cost="sum(tot_drug_cst)"))
        .withColumn(
            "rank", row_number().over(drug_window.orderBy(desc("total_claims"), NPI))
        )
        .filter(f"rank <= {count:d}")
    )
    drug_totals_df = eligible_df.groupBy(DRUG).agg(
        *named_exprs(drug_claims="sum(tot_clms)")
    )
    return (
        top_prescribers_df.unionByName(drug_totals_df, allowMissingColumns=True)
        .withColumn(
            "claim_share", col("total_claims") / F.max("drug_claims").over(drug_window)
        )
        .filter("rank IS NOT NULL")
        .select(DRUG, "rank", NPI, "total_claims", "total_cost", "claim_share")
    )


def prescriber_volume_ranking(records: DataFrame) -> DataFrame:
    """Rank all prescribers by claims, with the cumulative total and cumulative share of all claims."""
    totals_df = (
        filter_non_empty(filter_with_claims(records), NPI)
        .groupBy(NPI)
        .agg(*named_exprs(total_claims="sum(tot_clms)"))
    )
    return with_running_total(
        totals_df, [desc("total_claims"), asc(NPI)], "total_claims"
    ).selectExpr(
        NPI,
        "total_claims",
        "position",
        "running_total AS cumulative_claims",
        "running_total / grand_total AS cumulative_share",
    )


def prescriber_concentration(records: DataFrame) -> DataFrame:
    """Compute prescriber concentration metrics per drug and year.

    The metrics are the top decile's claim share, the minimum number of prescribers covering half the claims, and
    the Gini index. All three are derived from a histogram of per-prescriber claim totals. A drug with C claims has
    fewer than ``sqrt(2 * C)`` distinct totals, so its window partition stays small regardless of prescriber count.
    """
    drug_year_window = Window.partitionBy(DRUG, YEAR)
    cumulative_window = drug_year_window.orderBy(desc("claims"))
    histogram_df = (
        filter_non_empty(filter_with_claims(records), NPI)
        .groupBy(DRUG, YEAR, NPI)
        .agg(*named_exprs(claims="sum(tot_clms)"))
        .groupBy(DRUG, YEAR, "claims")
        .agg(*named_exprs(members="count(*)", volume="sum(claims)"))
        .withColumns(
            {
                "members_above": F.sum("members").over(cumulative_window)
                - col("members"),
                "volume_above": F.sum("volume").over(cumulative_window) - col("volume"),
                "prescribers": F.sum("members").over(drug_year_window),
                "total_claims": F.sum("volume").over(drug_year_window),
            }
        )
    )
    needed_for_top_decile = "(prescribers + 9) DIV 10 - members_above"
    needed_for_half = (
        "((total_claims + 1) DIV 2 - volume_above + claims - 1) DIV claims"
    )
    members_below = "prescribers - members_above - members"
    pairwise_diff_sum = (
        f"sum(cast(volume AS decimal(19,0)) * ({members_below} - members_above))"
    )
    return histogram_df.groupBy(DRUG, YEAR, "prescribers", "total_claims").agg(
        *named_exprs(
            top_tenth_share=f"sum(claims * greatest(0, least(members, {needed_for_top_decile}))) / total_claims",
            prescribers_for_half=f"sum(greatest(0, least(members, {needed_for_half})))",
        ),
        ratio(pairwise_diff_sum, "double(prescribers) * total_claims").alias("gini"),
    )


def prescriber_retention(records: DataFrame) -> DataFrame:
    """Count continuing, reactivated, new and lapsed prescribers per drug and year, relative to the prior year."""
    report_years = get_years_with_prior_year(records)
    usage_structs = ", ".join(
        f"struct({year}, max({YEAR} = {year}), max({YEAR} = {year - 1}))"
        for year in report_years
    )
    yearly_usage = f"cast(array({usage_structs}) AS array<struct<{YEAR}: int, now: boolean, before: boolean>>)"
    return (
        filter_non_empty(records, NPI, DRUG)
        .groupBy(DRUG, NPI)
        .agg(*named_exprs(first_year=f"min({YEAR})", usage=yearly_usage))
        .selectExpr(DRUG, "first_year", "inline(usage)")
        .filter("now OR before")
        .groupBy(DRUG, YEAR)
        .agg(
            *named_exprs(
                continuing="count_if(now AND before)",
                won_back=f"count_if(NOT before AND first_year < {YEAR})",
                first_time=f"count_if(first_year = {YEAR})",
                lapsed="count_if(NOT now)",
            )
        )
    )


def brand_switching(records: DataFrame) -> DataFrame:
    """Count prescribers by year-over-year transition of their top brand for each drug, including unchanged brands."""
    prior_year_window = Window.partitionBy(NPI, DRUG).orderBy(YEAR).rangeBetween(-1, -1)
    from_brand_window = Window.partitionBy(DRUG, YEAR, "from_brand")
    return (
        filter_non_empty(filter_with_claims(records), NPI, BRAND, DRUG)
        .groupBy(NPI, DRUG, YEAR, BRAND)
        .agg(*named_exprs(claims="sum(tot_clms)"))
        .repartition(NPI, DRUG)
        .groupBy(NPI, DRUG, YEAR)
        .agg(*named_exprs(to_brand=f"min(struct(-claims, {BRAND})).{BRAND}"))
        .withColumn("from_brand", first("to_brand").over(prior_year_window))
        .filter("from_brand IS NOT NULL")
        .groupBy(DRUG, YEAR, "from_brand", "to_brand")
        .agg(*named_exprs(prescribers="count(*)"))
        .withColumn(
            "share", col("prescribers") / F.sum("prescribers").over(from_brand_window)
        )
    )
