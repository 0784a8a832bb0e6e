"""Streaming jobs for API responses.

Each job stores its tables and checkpoints in ``output_dir``, processes all available input, and returns the
current contents of its main table.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when, window
from pyspark.sql.types import StructType

from claimloom.functions.aggregates import named_exprs
from claimloom.functions.json_pages import failure_reason, page_records
from claimloom.operators.cleaning import flag_suppressed, normalize
from claimloom.operators.extracts import (
    follow_runs,
    latest_good_pages,
    page_lengths,
    run_lookup,
)
from claimloom.operators.lookup import lookup_join, make_lookup
from claimloom.schema import RECORD_FIELDS, YEAR, build_string_schema
from claimloom.streaming.runner import StreamSpec, run_available_now
from claimloom.streaming.state import add_to_totals, deduplicate_stream
from claimloom.streaming.tables import DELETED, AppendTable, UpsertTable
from claimloom.workspace import cached, materialize

_COMPLETE_RUNS_SCHEMA = "run_id bigint, pages bigint, records bigint, completed_at timestamp, is_empty boolean"


def ingest_pages(
    pages: DataFrame,
    runs: DataFrame,
    output_dir: str,
    fields: Sequence[str] = RECORD_FIELDS,
) -> DataFrame:
    """Append cleaned, deduplicated records to ``records``. Invalid responses go to ``quarantine`` with a reason.

    ``fields`` lists the JSON keys to read, exactly as the API spells them.
    """
    spark = pages.sparkSession
    reason = (
        when(isnull(YEAR), "unknown_run").otherwise(failure_reason()).alias("reason")
    )
    parsed = (
        lookup_join(pages, run_lookup(runs, YEAR), "left")
        .withColumn(
            "parsed", when(isnotnull(YEAR), page_records(build_string_schema(fields)))
        )
        .withColumn("_unusable", when(isnull("parsed"), struct(*pages.columns, reason)))
        .selectExpr("explode_outer(parsed) AS record", YEAR, "_unusable")
        .filter("record IS NOT NULL OR _unusable IS NOT NULL")
        .select("record.*", YEAR, "_unusable")
    )
    cleaned = flag_suppressed(normalize(parsed))
    records = AppendTable(
        spark, f"{output_dir}/records", cleaned.drop("_unusable").schema
    )
    quarantine = UpsertTable(
        spark,
        f"{output_dir}/quarantine",
        ["page_id"],
        parsed.select("_unusable.*").schema,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            records.append(
                batch_df.filter("_unusable IS NULL").drop("_unusable"), batch_id
            )
            quarantine.upsert(
                batch_df.filter("_unusable IS NOT NULL").select("_unusable.*"), batch_id
            )

    run_available_now(
        output_dir, StreamSpec("records", deduplicate_stream(cleaned), write_batch)
    )
    return records.read()


def track_run_completion(
    pages: DataFrame, runs: DataFrame, output_dir: str
) -> DataFrame:
    """Maintain ``complete_runs``, the table of runs whose pages have all arrived.

    Page lengths are stored without the response bodies, and each micro-batch re-evaluates the runs it affects.
    A later response can therefore update an entry, or delete it if the former last page is now full.
    """
    spark = pages.sparkSession
    lengths = page_lengths(
        lookup_join(pages.filter("http_status = 200"), run_lookup(runs, "page_size"))
    )
    lengths_table = UpsertTable(
        spark, f"{output_dir}/page_lengths", ["run_id", "page_id"], lengths.schema
    )
    complete_runs = UpsertTable(
        spark,
        f"{output_dir}/complete_runs",
        ["run_id"],
        StructType.fromDDL(_COMPLETE_RUNS_SCHEMA),
    )

    def update_completion(batch_df: DataFrame, batch_id: int) -> None:
        new_pages = materialize(batch_df.distinct())
        lengths_table.upsert(new_pages, batch_id)
        affected_runs = make_lookup(
            new_pages.select("run_id").distinct(),
            ["run_id"],
            low="min(run_id)",
            high="max(run_id)",
        )
        # Run ids increase over time, so a range predicate lets the scan skip the files of old runs.
        in_range = col("run_id").between(
            lit(affected_runs.metrics["low"]), lit(affected_runs.metrics["high"])
        )
        latest_pages = latest_good_pages(
            lengths_table.read(only=affected_runs).filter(in_range),
            ["page_size", "fetched_at"],
        )
        changes = follow_runs(latest_pages).selectExpr(
            "run_id",
            "pages",
            "records",
            "fetched_at AS completed_at",
            "records = 0 AS is_empty",
            f"NOT ended AS {DELETED}",
        )
        complete_runs.upsert(changes, batch_id)

    run_available_now(
        output_dir, StreamSpec("complete_runs", lengths, update_completion)
    )
    return complete_runs.read()


def watch_fetch_health(pages: DataFrame, output_dir: str) -> DataFrame:
    """Maintain ``hourly``: counts of requests, outcomes and returned records by UTC hour of the request."""
    responses = page_lengths(pages).select(
        "page_id", "fetched_at", "http_status", "records"
    )
    increments = deduplicate_stream(responses).select(
        window("fetched_at", "1 hour")["start"].alias("window_start"),
        *named_exprs(
            requests="1L",
            timeouts="if(http_status IS NULL, 1L, 0)",
            http_errors="if(http_status <> 200, 1L, 0)",
            good_pages="if(records IS NOT NULL, 1L, 0)",
            bad_bodies="if(http_status = 200 AND records IS NULL, 1L, 0)",
            records="coalesce(records, 0L)",
        ),
    )
    hourly = UpsertTable(
        pages.sparkSession, f"{output_dir}/hourly", ["window_start"], increments.schema
    )
    run_available_now(
        output_dir, StreamSpec("hourly", increments, partial(add_to_totals, hourly))
    )
    return hourly.read()
