"""Data marts for dashboards and analysts. Each run is a full refresh."""

from pyspark.sql import DataFrame

from claimloom.reports.dashboard import chart_data
from claimloom.reports.prescribers import prescriber_history
from claimloom.reports.sketches import build_reach_sketches
from claimloom.sinks.parquet import write_and_read


def refresh_dashboard(records_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one partition per chart to ``output_dir/chart=<name>`` and read them all back."""
    return write_and_read(chart_data(records_df), output_dir, ["chart"])


def refresh_history(records_df: DataFrame, table_path: str) -> DataFrame:
    """Write the prescriber state and specialty history and read it back."""
    return write_and_read(prescriber_history(records_df), table_path)


def refresh_prescriber_sketches(records_df: DataFrame, table_path: str) -> DataFrame:
    """Write one distinct-prescriber sketch per drug and year and read the sketches back."""
    return write_and_read(build_reach_sketches(records_df), table_path)
