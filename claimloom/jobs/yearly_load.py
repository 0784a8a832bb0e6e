"""Load a release into a multi-year table, overwriting only the year partitions present in the release."""

from pyspark.sql import DataFrame

from claimloom.errors import ReconciliationError
from claimloom.functions.aggregates import named_exprs, unsuppressed_totals
from claimloom.operators.cleaning import clean
from claimloom.operators.filters import get_release_years
from claimloom.schema import NPI, STATE, YEAR
from claimloom.sinks.partitioned import PartitionedTable
from claimloom.workspace import observe_metrics, run_concurrently


def load_years(source: DataFrame, initial: DataFrame, table_path: str) -> DataFrame:
    """Clean and load ``source``, then return the table. A missing table is first created from ``initial``.

    Partitions for other years are not modified. Raises ``ReconciliationError`` if a year's stored row count differs
    from its cleaned row count.
    """
    table, years = run_concurrently(
        source.sparkSession,
        lambda: PartitionedTable.open(table_path, (YEAR,), initial),
        lambda: get_release_years(source),
    )
    year_by_metric = {f"year_{index}": year for index, year in enumerate(years)}
    cleaned_df, observation = observe_metrics(
        clean(source),
        **{name: f"count_if({YEAR} = {year})" for name, year in year_by_metric.items()},
    )
    table.replace(cleaned_df)

    stored_df = table.read()
    stored_counts = dict(stored_df.groupBy(YEAR).count().collect())
    for name, year in year_by_metric.items():
        if stored_counts.get(year) != observation.get[name]:
            raise ReconciliationError(
                f"{year} has {stored_counts.get(year, 0)} rows where {observation.get[name]} were cleaned"
            )
    return stored_df


def year_state_summary(records: DataFrame) -> DataFrame:
    """Return record, suppressed-row and prescriber counts, plus total claims and cost, by year and state."""
    return (
        records.groupBy(YEAR, STATE)
        .agg(
            *named_exprs(num_records="count(*)", prescribers=f"count(DISTINCT {NPI})"),
            *unsuppressed_totals(),
        )
        .select(
            YEAR,
            STATE,
            "num_records",
            "suppressed_rows",
            "prescribers",
            "total_claims",
            "total_cost",
        )
    )
