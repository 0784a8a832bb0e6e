"""Filters that select the cleaned records used by reports."""

from pyspark.sql import DataFrame

from claimloom.schema import YEAR


def filter_unsuppressed(records: DataFrame) -> DataFrame:
    """Keep records whose claim count is not suppressed. This also excludes the cost of suppressed records."""
    return records.filter("NOT is_suppressed")


def filter_with_claims(records: DataFrame) -> DataFrame:
    """Keep unsuppressed records with at least one claim."""
    return records.filter("NOT is_suppressed AND tot_clms > 0")


def filter_priced(records: DataFrame) -> DataFrame:
    """Keep unsuppressed records with positive claims and cost, so that cost per claim is defined."""
    return records.filter("NOT is_suppressed AND tot_clms > 0 AND tot_drug_cst > 0")


def filter_non_empty(records: DataFrame, *columns: str) -> DataFrame:
    """Keep records where all the given string ``columns`` are non-null and non-empty."""
    return records.filter(" AND ".join(f"{column} <> ''" for column in columns))


def get_release_years(records: DataFrame) -> list[int]:
    """Return the sorted distinct years. Filtering on them as literals lets Spark prune the files of other years."""
    return sorted(row[YEAR] for row in records.select(YEAR).distinct().collect())


def get_years_with_prior_year(records: DataFrame) -> list[int]:
    """Return the years whose prior year is also present, for year-over-year comparisons."""
    years = get_release_years(records)
    return [year for year in years if year - 1 in years]
