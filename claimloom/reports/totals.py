"""Summary metrics for a warehouse table. Sums and rankings exclude suppressed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from claimloom.functions.aggregates import named_exprs, record_totals
from claimloom.functions.numbers import rounded_ratio
from claimloom.operators.filters import filter_unsuppressed
from claimloom.schema import BRAND, CLAIMS, COST, LAST_NAME, NPI, SPECIALTY, STATE

LISTING_COLUMNS = (NPI, LAST_NAME, STATE, CLAIMS, COST)


def _pct_suppressed() -> Column:
    return (
        rounded_ratio("100 * count_if(is_suppressed)", "count(*)")
        .cast("double")
        .alias("pct_suppressed")
    )


def row_count(records: DataFrame) -> DataFrame:
    """Count all rows, including suppressed rows and duplicates."""
    return records.agg(*named_exprs(row_count="count(*)"))


def suppressed_pct(records: DataFrame) -> DataFrame:
    """Return the percentage of rows that are suppressed."""
    return records.agg(_pct_suppressed())


def dataset_overview(records: DataFrame) -> DataFrame:
    """Return the row count, exact distinct prescriber and state counts, and suppressed row count and percentage."""
    count_exprs = named_exprs(
        total_rows="count(*)",
        unique_prescribers=f"count(DISTINCT {NPI})",
        states_represented=f"count(DISTINCT {STATE})",
        suppressed_rows="count_if(is_suppressed)",
    )
    return records.agg(*count_exprs, _pct_suppressed())


def total_cost_and_claims(records: DataFrame) -> DataFrame:
    """Return total cost and total claims."""
    return filter_unsuppressed(records).agg(
        *named_exprs(total_drug_cost="sum(tot_drug_cst)", total_claims="sum(tot_clms)")
    )


def avg_cost_per_claim(records: DataFrame, result_type: str = "double") -> DataFrame:
    """Return total cost divided by total claims. Records with a null cost still count toward total claims."""
    average = rounded_ratio("sum(tot_drug_cst)", "sum(tot_clms)")
    return filter_unsuppressed(records).agg(
        average.cast(result_type).alias("avg_cost_per_claim")
    )


def brand_breakdown(records: DataFrame) -> DataFrame:
    """Return the record count, total claims and total cost per brand, sorted by cost descending."""
    return (
        filter_unsuppressed(records)
        .groupBy(BRAND)
        .agg(*record_totals())
        .orderBy(*brand_sort_order())
    )


def brand_claim_share(records: DataFrame) -> DataFrame:
    """Return each brand's total claims and its percentage of all claims."""
    brand_totals_df = (
        filter_unsuppressed(records)
        .groupBy(BRAND)
        .agg(*named_exprs(total_claims="sum(tot_clms)"))
    )
    return (
        brand_totals_df.withColumn(
            "all_claims", brand_totals_df.agg(F.sum("total_claims")).scalar()
        )
        .withColumn(
            "pct_claims",
            rounded_ratio("100BD * total_claims", "all_claims").cast("double"),
        )
        .drop("all_claims")
    )


def cost_by_state(records: DataFrame) -> DataFrame:
    """Return the total cost and record count per state."""
    return (
        filter_unsuppressed(records)
        .groupBy(STATE)
        .agg(*named_exprs(total_cost="sum(tot_drug_cst)", num_records="count(*)"))
    )


def claims_by_type(records: DataFrame) -> DataFrame:
    """Return the total claims and record count per specialty."""
    return (
        filter_unsuppressed(records)
        .groupBy(SPECIALTY)
        .agg(*named_exprs(total_claims="sum(tot_clms)", num_records="count(*)"))
    )


def top_states_by_cost(records: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` states by total cost."""
    return (
        cost_by_state(records)
        .orderBy(*_descending_order("total_cost", STATE))
        .limit(count)
    )


def top_types_by_claims(records: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` specialties by total claims."""
    return (
        claims_by_type(records)
        .orderBy(*_descending_order("total_claims", SPECIALTY))
        .limit(count)
    )


def top_records_by_claims(records: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` individual records by claims. A prescriber may appear more than once."""
    listing_df = filter_unsuppressed(records).select(*LISTING_COLUMNS)
    return listing_df.orderBy(*record_sort_order()).limit(count)


def brand_sort_order() -> list[Column]:
    """Return the sort order used by :func:`brand_breakdown`."""
    return _descending_order("total_cost", BRAND)


def record_sort_order() -> list[Column]:
    """Return the sort order used by :func:`top_records_by_claims`."""
    return _descending_order(CLAIMS, NPI, LAST_NAME, STATE, COST)


def _descending_order(sort_col: str, *tie_breakers: str) -> list[Column]:
    return [desc_nulls_last(sort_col), *map(asc_nulls_last, tie_breakers)]
