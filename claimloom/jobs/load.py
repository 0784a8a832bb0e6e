"""Publish a clean dataset, register it as the warehouse table, and validate the table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.validation import validation_report
from claimloom.sinks.catalog import replace_table
from claimloom.sinks.parquet import get_current_version_path, publish_dataset
from claimloom.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The loaded catalog ``table``, its row and column counts, and the validation results in ``checks``."""

    table: DataFrame
    rows: int
    columns: int
    checks: DataFrame


def load_and_validate(
    spark: SparkSession,
    clean_path: str,
    storage_path: str,
    table_name: str,
    expected_rows: int,
) -> LoadResult:
    """Publish a new version and point the table at it. The table keeps its previous data until this succeeds.

    A row count mismatch logs a warning and does not fail the job.
    """
    publish_dataset(spark, clean_path, storage_path)
    table_df = replace_table(
        spark, table_name, get_current_version_path(spark, storage_path)
    )

    checks_df = materialize(validation_report(table_df, expected_rows))
    results = checks_df.collect()
    row_count = next(
        int(result.value) for result in results if result.metric == "row_count"
    )
    log.info(
        "%s has %d rows and %d columns", table_name, row_count, len(table_df.columns)
    )
    for result in results:
        log.info("check: %s", result.asDict())
    if row_count != expected_rows:
        log.warning(
            "%s has %d rows where %d were expected",
            table_name,
            row_count,
            expected_rows,
        )
    return LoadResult(table_df, row_count, len(table_df.columns), checks_df)
