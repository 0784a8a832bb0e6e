"""Parse, standardise, flag and deduplicate raw text records.

Column names are matched case-insensitively. Listed columns missing from the DataFrame are skipped, and unlisted
columns pass through unchanged.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from claimloom.functions.numbers import parse_amount, parse_count
from claimloom.functions.text import normalize_name
from claimloom.schema import (
    AMOUNT_FIELDS,
    CLAIMS,
    COUNT_FIELDS,
    NAME_FIELDS,
    SUPPRESSED,
)


def find_matching_columns(records: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns that match ``names`` case-insensitively, preserving the DataFrame's order and casing."""
    lowercase_names = {name.lower() for name in names}
    return [column for column in records.columns if column.lower() in lowercase_names]


def coerce_measures(
    records: DataFrame,
    count_cols: Iterable[str] = COUNT_FIELDS,
    amount_cols: Iterable[str] = AMOUNT_FIELDS,
) -> DataFrame:
    """Parse counts to bigint and amounts to decimal(18,2). Invalid values become null."""
    parsed_cols = {
        column: parse_count(column)
        for column in find_matching_columns(records, count_cols)
    }
    parsed_cols |= {
        column: parse_amount(column)
        for column in find_matching_columns(records, amount_cols)
    }
    return records.withColumns(parsed_cols)


def standardize_names(
    records: DataFrame, name_cols: Iterable[str] = NAME_FIELDS
) -> DataFrame:
    """Trim and upper-case prescriber and product names."""
    return records.withColumns(
        {
            column: normalize_name(column)
            for column in find_matching_columns(records, name_cols)
        }
    )


def normalize(records: DataFrame) -> DataFrame:
    """Parse the measures and standardise the names without adding or removing rows."""
    return standardize_names(coerce_measures(records))


def flag_suppressed(records: DataFrame) -> DataFrame:
    """Flag records whose parsed claim count is null, so that reports do not treat it as zero."""
    if not find_matching_columns(records, [CLAIMS]):
        return records
    return records.withColumn(SUPPRESSED, isnull(CLAIMS))


def clean(records: DataFrame) -> DataFrame:
    """Normalise and flag the records, then deduplicate on all columns.

    Duplicates are combined map-side before the single shuffle, so a heavily repeated row does not cause skew.
    """
    return flag_suppressed(normalize(records)).distinct()
