"""Load one slice from the raw source into a warehouse table, with validation and reconciliation."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimloom.errors import EmptyExtractError
from claimloom.functions.aggregates import named_exprs, unsuppressed_totals
from claimloom.jobs.extract import StoredSlice, store_slice
from claimloom.jobs.load import LoadResult, load_and_validate
from claimloom.operators.slices import Slice, filter_slice
from claimloom.schema import YEAR
from claimloom.workspace import materialize_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SliceLoadConfig:
    """Configuration for all pipeline stages."""

    wanted: Slice
    raw_dir: str
    clean_dir: str
    storage_dir: str
    table_name: str

    @classmethod
    def under(
        cls, output_dir: str, target_slice: Slice, table_name: str
    ) -> "SliceLoadConfig":
        """Create a config with the default ``raw``, ``clean`` and ``published`` directories under ``output_dir``."""
        return cls(
            target_slice,
            f"{output_dir}/raw",
            f"{output_dir}/clean",
            f"{output_dir}/published",
            table_name,
        )


@dataclass(frozen=True)
class SliceLoadResult:
    """Results of each stage. ``ledger`` is the per-year source-to-target reconciliation report."""

    stored: StoredSlice
    load: LoadResult
    ledger: DataFrame


def load_slice(source_df: DataFrame, config: SliceLoadConfig) -> SliceLoadResult:
    """Snapshot, clean, publish, load, validate and reconcile. An empty slice fails before anything is written.

    The source is scanned once. Each stage fully rebuilds its output from the previous stage, so a rerun recovers from
    a failure at any point.
    """
    raw_df, extract_metrics = materialize_with_metrics(
        filter_slice(source_df, config.wanted)
    )
    if not extract_metrics["row_count"]:
        raise EmptyExtractError(f"no records for {config.wanted}")
    stored_slice = store_slice(raw_df, config.wanted, config.raw_dir, config.clean_dir)
    storage_path = f"{config.storage_dir}/{config.wanted.name}"
    load_result = load_and_validate(
        source_df.sparkSession,
        stored_slice.clean_path,
        storage_path,
        config.table_name,
        stored_slice.clean_rows,
    )

    report_df, report_metrics = materialize_with_metrics(
        build_reconciliation_report(raw_df, stored_slice.clean, load_result.table),
        off="count_if(NOT reconciled)",
    )
    if report_metrics["off"]:
        log.warning(
            "%s differs from the clean data in %d years",
            config.table_name,
            report_metrics["off"],
        )
    return SliceLoadResult(stored_slice, load_result, report_df)


def build_reconciliation_report(
    raw_df: DataFrame, clean_df: DataFrame, loaded_df: DataFrame
) -> DataFrame:
    """Report per-year raw, dropped and loaded row counts, the loaded totals, and whether they match the clean data."""
    metric_names = ("rows", "suppressed", "claims", "cost")

    def aggregate_by_year(df: DataFrame, stage: str) -> DataFrame:
        totals_df = df.groupBy(YEAR).agg(
            *named_exprs(num_records="count(*)"), *unsuppressed_totals()
        )
        return totals_df.toDF(YEAR, *[f"{stage}_{metric}" for metric in metric_names])

    return (
        raw_df.groupBy(YEAR)
        .agg(*named_exprs(raw_rows="count(*)"))
        .join(aggregate_by_year(clean_df, "clean"), YEAR, "left")
        .join(aggregate_by_year(loaded_df, "loaded"), YEAR, "left")
        .fillna(0, ["clean_rows", "loaded_rows", "loaded_suppressed"])
        .selectExpr(
            YEAR,
            "raw_rows",
            "raw_rows - clean_rows AS duplicates_dropped",
            "loaded_rows",
            "loaded_suppressed AS suppressed_rows",
            "loaded_claims AS total_claims",
            "loaded_cost AS total_cost",
            " AND ".join(
                f"clean_{metric} <=> loaded_{metric}" for metric in metric_names
            )
            + " AS reconciled",
        )
    )
