"""Build a raw snapshot, a data profile and a clean dataset from saved API responses."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimloom.errors import EmptyExtractError
from claimloom.functions.aggregates import named_exprs
from claimloom.functions.json_pages import value_sql
from claimloom.functions.text import literal_sql
from claimloom.operators.cleaning import clean
from claimloom.operators.extracts import pool_finished_runs, run_lookup, run_status
from claimloom.operators.lookup import lookup_join
from claimloom.operators.profiling import SAMPLE_ROWS, RawProfile, null_count_sql
from claimloom.operators.slices import FILTER_COLUMNS, Slice
from claimloom.schema import RECORD_FIELDS, YEAR
from claimloom.sinks.csv_snapshot import write_snapshot
from claimloom.sinks.parquet import write_and_read, write_dataset
from claimloom.sources.pages import failed_responses, traced_records
from claimloom.workspace import (
    materialize_with_metrics,
    observe_metrics,
    run_concurrently,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredSlice:
    """Output paths and statistics for a slice. ``clean`` is the clean dataset read back from storage."""

    raw_path: str
    clean_path: str
    profile: RawProfile
    clean: DataFrame
    clean_rows: int

    @property
    def duplicates_dropped(self) -> int:
        """The number of duplicate rows removed during cleaning."""
        return self.profile.rows - self.clean_rows


@dataclass(frozen=True)
class ExtractResult:
    """The stored slice, its failed runs, and the unknown JSON keys dropped from its records."""

    stored: StoredSlice
    failed_runs: DataFrame
    unknown_keys: DataFrame


def extract_and_clean(
    runs: DataFrame,
    pages: DataFrame,
    target_slice: Slice,
    raw_dir: str,
    clean_dir: str,
    fields: Sequence[str] = RECORD_FIELDS,
) -> ExtractResult:
    """Combine the records from the slice's finished runs and write the raw and clean datasets.

    Runs with missing pages are excluded. If there are no records, the job fails before writing anything.
    ``fields`` lists the JSON keys to read, exactly as named in the API. Failed runs and unknown keys are written to two
    datasets alongside the raw snapshot.
    """

    def parse_fields(df: DataFrame) -> DataFrame:
        field_values = ", ".join(map(value_sql, fields))
        known_keys = ", ".join(map(literal_sql, fields))
        return df.selectExpr(
            "*",
            f"struct({field_values}) AS fields",
            f"array_except(keys, array({known_keys})) AS unknown",
        )

    matches_slice = (col("filter_field") == target_slice.field) & (
        col("filter_value") == target_slice.value
    )
    slice_runs = run_lookup(runs.filter(matches_slice), YEAR, "page_size")
    combined = pool_finished_runs(slice_runs, pages, parse_fields)
    failed_run_count = (
        slice_runs.metrics["row_count"] - combined.finished.metrics["row_count"]
    )
    if not combined.size:
        raise EmptyExtractError(
            f"no records for {target_slice}; {failed_run_count} of its runs failed"
        )

    runs_path, keys_path = (
        f"{raw_dir}/{target_slice.name}_{suffix}.parquet"
        for suffix in ("failed_runs", "unknown_keys")
    )
    key_counts_df = (
        combined.records.selectExpr("explode(unknown) AS key_name")
        .groupBy("key_name")
        .agg(*named_exprs(records="count(*)"))
    )
    key_counts_df, key_observation = observe_metrics(
        key_counts_df, example="min(key_name)"
    )
    stored_slice, failed_runs_df, unknown_keys_df = run_concurrently(
        runs.sparkSession,
        lambda: store_slice(
            combined.records.select("fields.*", YEAR), target_slice, raw_dir, clean_dir
        ),
        lambda: write_and_read(
            lookup_join(slice_runs.rows, combined.finished, "anti"), runs_path
        ),
        lambda: write_and_read(key_counts_df, keys_path),
    )
    if failed_run_count:
        log.warning(
            "%d runs for %s failed; see %s", failed_run_count, target_slice, runs_path
        )
    if unknown_key_count := key_observation.get["row_count"]:
        log.warning(
            "%d keys are unknown, such as %r; see %s",
            unknown_key_count,
            key_observation.get["example"],
            keys_path,
        )
    return ExtractResult(stored_slice, failed_runs_df, unknown_keys_df)


def store_slice(
    raw_df: DataFrame, target_slice: Slice, raw_dir: str, clean_dir: str
) -> StoredSlice:
    """Write a raw CSV snapshot and a clean Parquet dataset, both named after the slice, and log its profile.

    Counts are collected as observed metrics during the writes, so profiling needs no extra scan.
    """
    raw_path = f"{raw_dir}/{target_slice.name}_raw.csv"
    clean_path = f"{clean_dir}/{target_slice.name}_clean.parquet"
    null_metrics = {
        f"nulls_{index}": column for index, column in enumerate(raw_df.columns)
    }
    snapshot_df, raw_observation = observe_metrics(
        raw_df,
        **{metric: null_count_sql(column) for metric, column in null_metrics.items()},
    )
    clean_df, clean_observation = observe_metrics(clean(raw_df))
    _, written_df, sample = run_concurrently(
        raw_df.sparkSession,
        lambda: write_snapshot(snapshot_df, raw_path),
        lambda: write_and_read(clean_df, clean_path),
        lambda: raw_df.take(SAMPLE_ROWS),
    )

    raw_metrics = raw_observation.get
    profile = RawProfile.of(
        raw_df, raw_metrics["row_count"], map(raw_metrics.get, null_metrics), sample
    )
    stored_slice = StoredSlice(
        raw_path, clean_path, profile, written_df, clean_observation.get["row_count"]
    )
    log.info(
        "wrote %d rows of %d columns to %s: %s",
        profile.rows,
        len(profile.types),
        raw_path,
        profile,
    )
    log.info(
        "wrote %d rows to %s, without %d duplicates",
        stored_slice.clean_rows,
        clean_path,
        stored_slice.duplicates_dropped,
    )
    return stored_slice


def plan_resumption(
    runs: DataFrame, pages: DataFrame, unfinished_path: str
) -> DataFrame:
    """Return each run's status, and write the unfinished runs with their resume offsets for ``fetch_runs``."""
    status_df, metrics = materialize_with_metrics(
        run_status(runs, pages), unfinished="count_if(status <> 'complete')"
    )
    unfinished_df = status_df.filter("status <> 'complete'").select(
        "run_id", YEAR, *FILTER_COLUMNS, "page_size", "resume_offset"
    )
    write_dataset(unfinished_df, unfinished_path)
    log.info("%(unfinished)d of %(row_count)d runs are unfinished", metrics)
    return status_df.select(
        "run_id",
        "status",
        "pages_done",
        "records_done",
        "resume_offset",
        "failed_requests",
    )


def scan_saved_pages(
    pages: DataFrame, quarantine_path: str, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Quarantine failed and malformed responses, and return ``fields`` for the records in the valid responses."""
    write_quarantine = partial(write_dataset, failed_responses(pages), quarantine_path)
    _, records_df = run_concurrently(
        pages.sparkSession, write_quarantine, partial(traced_records, pages, fields)
    )
    return records_df
