"""Plans that run the batch jobs and sinks in a scratch directory and return their output."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimloom.jobs import (
    end_to_end,
    explore,
    extract,
    fanout,
    intake,
    load,
    marts,
    merge,
    open_schema,
    quarantine,
    slice_refresh,
    warehouse,
    yearly_load,
)
from claimloom.operators.cleaning import clean
from claimloom.plans.defaults import (
    CANDIDATE_SLICES,
    EXPECTED_ROWS,
    TRACKED_DRUG,
    TRACKED_SLICE,
)
from claimloom.sinks import catalog, csv_snapshot, parquet
from claimloom.sources.tables import read_table, table_path
from claimloom.workspace import new_scratch_dir


def _read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_records")


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_records")


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_runs")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_pages")


@contextmanager
def _temp_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table from the catalog on exit. Its data files remain readable."""
    table_name = f"claimloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def _staged_table(spark: SparkSession, data_dir: str) -> Iterator[str]:
    with _temp_table(spark) as table_name:
        catalog.replace_table(spark, table_name, table_path(data_dir, "staged_records"))
        yield table_name


def explore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the full source and in each candidate slice, to help choose a slice to extract."""
    return explore.explore(_read_source(spark, data_dir), CANDIDATE_SLICES).sizes


def json_pages_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all saved API responses into a single raw table with lineage columns."""
    return extract.scan_saved_pages(
        _read_pages(spark, data_dir), new_scratch_dir(spark, "quarantine")
    )


def extract_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify extract runs as complete or incomplete, and find the offset to resume each from."""
    scratch_dir = new_scratch_dir(spark, "unfinished")
    return extract.plan_resumption(
        _read_runs(spark, data_dir), _read_pages(spark, data_dir), scratch_dir
    )


def extract_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a raw snapshot, a profile and a cleaned dataset from the tracked drug's API responses."""
    scratch_dir = new_scratch_dir(spark, "extract")
    runs = _read_runs(spark, data_dir)
    pages = _read_pages(spark, data_dir)
    result = extract.extract_and_clean(
        runs, pages, TRACKED_SLICE, f"{scratch_dir}/raw", f"{scratch_dir}/clean"
    )
    return result.stored.clean


def raw_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw source to CSV and read it back unchanged."""
    source = _read_source(spark, data_dir)
    scratch_dir = new_scratch_dir(spark, "snapshot")
    csv_snapshot.write_snapshot(source, scratch_dir)
    return csv_snapshot.read_snapshot(spark, scratch_dir, source.schema)


def clean_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned source to typed Parquet and read it back."""
    return parquet.write_and_read(
        clean(_read_source(spark, data_dir)), new_scratch_dir(spark, "clean")
    )


def publish_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the staged records to shared storage and read the copy."""
    staged_path = table_path(data_dir, "staged_records")
    return parquet.publish_dataset(
        spark, staged_path, new_scratch_dir(spark, "published")
    )


def load_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the faulty warehouse table with the staged records and read it from the catalog."""
    with _temp_table(spark) as table_name:
        catalog.replace_table(spark, table_name, table_path(data_dir, "loaded_slice"))
        return catalog.replace_table(
            spark, table_name, table_path(data_dir, "staged_records")
        )


def table_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the warehouse table."""
    with _staged_table(spark, data_dir) as table_name:
        return catalog.table_shape(spark, table_name)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the warehouse table by name with Spark SQL."""
    with _staged_table(spark, data_dir) as table_name:
        return spark.sql(f"SELECT * FROM {table_name}")


def load_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged records, overwrite the warehouse table with them, and run the validation checks."""
    staged_path = table_path(data_dir, "staged_records")
    publish_dir = new_scratch_dir(spark, "published")
    with _temp_table(spark) as table_name:
        return load.load_and_validate(
            spark, staged_path, publish_dir, table_name, EXPECTED_ROWS
        ).checks


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tracked drug from the raw source into a validated table and return the row count reconciliation."""
    with _temp_table(spark) as table_name:
        config = end_to_end.SliceLoadConfig.under(
            new_scratch_dir(spark, "slice"), TRACKED_SLICE, table_name
        )
        return end_to_end.load_slice(_read_source(spark, data_dir), config).ledger


def warehouse_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tracked drug's warehouse table and run the dashboard's four analyses on it."""
    with _temp_table(spark) as table_name:
        return warehouse.load_and_analyse(
            _read_staged(spark, data_dir),
            TRACKED_DRUG,
            new_scratch_dir(spark, "drug"),
            table_name,
        )


def open_schema_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all completed runs, matching keys case-insensitively and preserving fields outside the schema."""
    runs = _read_runs(spark, data_dir)
    pages = _read_pages(spark, data_dir)
    with _temp_table(spark) as table_name:
        result = open_schema.load_open_schema(
            runs, pages, new_scratch_dir(spark, "open"), table_name
        )
        return open_schema.with_extras_as_text(result.table)


def stored_source_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stored revisions without assuming a fixed schema and return a per-column report."""
    return intake.ingest_source(
        spark,
        table_path(data_dir, "record_revisions"),
        new_scratch_dir(spark, "intake"),
    ).columns


def slice_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one table from overlapping extracts, with each completed run overwriting its own slice."""
    runs = _read_runs(spark, data_dir)
    pages = _read_pages(spark, data_dir)
    return slice_refresh.refresh_slices(
        runs, pages, new_scratch_dir(spark, "refreshed")
    ).table


def slice_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, clean and write every requested slice in one run."""
    slices = read_table(spark, data_dir, "candidate_slices")
    return fanout.fan_out_slices(
        _read_source(spark, data_dir), slices, new_scratch_dir(spark, "slices")
    )


def yearly_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned source into the multi-year table and aggregate the table by year and state."""
    scratch_dir = new_scratch_dir(spark, "warehouse")
    table = yearly_load.load_years(
        _read_source(spark, data_dir), _read_staged(spark, data_dir), scratch_dir
    )
    return yearly_load.year_state_summary(table)


def merge_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections and withdrawals into the warehouse table."""
    scratch_dir = new_scratch_dir(spark, "merge")
    revisions = read_table(spark, data_dir, "record_revisions")
    staged = _read_staged(spark, data_dir)
    return merge.merge_revisions(
        revisions, staged, f"{scratch_dir}/table", f"{scratch_dir}/quarantine"
    ).table


def quarantine_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned source and return the records quarantined for failing validation."""
    source = _read_source(spark, data_dir)
    scratch_dir = new_scratch_dir(spark, "screened")
    return quarantine.load_with_quarantine(source, scratch_dir).quarantine


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three chart datasets for every drug."""
    return marts.refresh_dashboard(
        _read_staged(spark, data_dir), new_scratch_dir(spark, "charts")
    )
