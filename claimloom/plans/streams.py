"""Plans that stream a table from the beginning into a scratch directory and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.tables import read_table, stream_table
from claimloom.streaming import pages, revisions
from claimloom.workspace import new_scratch_dir


def _stream_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "api_pages")


def _stream_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "record_revisions")


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of API responses into a cleaned, deduplicated table."""
    runs = read_table(spark, data_dir, "extract_runs")
    return pages.ingest_pages(
        _stream_pages(spark, data_dir), runs, new_scratch_dir(spark, "ingest")
    )


def stream_run_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract runs for which all pages have arrived."""
    runs = read_table(spark, data_dir, "extract_runs")
    return pages.track_run_completion(
        _stream_pages(spark, data_dir), runs, new_scratch_dir(spark, "completion")
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API requests, failures and delivered records per hour."""
    return pages.watch_fetch_health(
        _stream_pages(spark, data_dir), new_scratch_dir(spark, "health")
    )


def stream_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the revision stream and return the latest version of each revised record."""
    return revisions.upsert_revisions(
        _stream_revisions(spark, data_dir), new_scratch_dir(spark, "upsert")
    )


def stream_cost_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update total cost by year and state as revisions arrive."""
    staged = read_table(spark, data_dir, "staged_records")
    scratch_dir = new_scratch_dir(spark, "totals")
    return revisions.track_cost_by_state(
        _stream_revisions(spark, data_dir), staged, scratch_dir
    )


def stream_revision_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor revision volume, suppression and lateness by state over a one-week sliding window."""
    return revisions.monitor_revisions(
        _stream_revisions(spark, data_dir), new_scratch_dir(spark, "monitor")
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each correction whose cost per claim is far above the average in the staged records."""
    staged = read_table(spark, data_dir, "staged_records")
    scratch_dir = new_scratch_dir(spark, "alerts")
    return revisions.raise_price_alerts(
        _stream_revisions(spark, data_dir), staged, scratch_dir
    )
