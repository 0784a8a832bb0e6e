"""Read an offset-paginated API from the executors when the page count is unknown.

A run's pages are assigned round-robin to parallel *lanes*: with n lanes, lane i requests pages i, i + n, i + 2n and
so on, and stops at its first short page. Pages are fetched in bounded *waves*, each persisted before the next starts.
Losing an executor therefore repeats only part of one wave, and downstream stages never call the API again.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from math import ceil
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from claimloom import files
from claimloom.errors import PageError
from claimloom.functions.aggregates import named_exprs
from claimloom.functions.json_pages import page_length, page_records
from claimloom.functions.text import quoted
from claimloom.operators.slices import Slice
from claimloom.schema import PAGES, build_string_schema
from claimloom.shipping import pickle_module_by_value
from claimloom.sources.endpoints import BulkEndpoint, Endpoint, PageRequest
from claimloom.sources.pages import column_names, record_keys
from claimloom.workspace import (
    materialize_with_metrics,
    observe_metrics,
    new_scratch_dir,
)

pickle_module_by_value(__name__)

# The API truncates larger pages to this size, and a truncated page would be mistaken for the last page.
MAX_PAGE_SIZE = 5000

SAVED_PAGES_SCHEMA = StructType([*PAGES.fields, StructField("records", IntegerType())])

_RESPONSE_SCHEMA = StructType(
    [field for field in SAVED_PAGES_SCHEMA if field.name != "page_id"]
)
_ARROW_RESPONSE_SCHEMA = to_arrow_schema(_RESPONSE_SCHEMA)
_BYTES_PER_ARROW_BATCH = 16 * 2**20

# Keep row groups small: bodies are large and compress well, and a reader may decompress a whole row group at once.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.max": 100,
}


@dataclass(frozen=True)
class Pace:
    """Limits on concurrent requests and on the size of each wave."""

    concurrency: int = 8
    runs_per_wave: int = 10_000
    pages_per_lane: int = 500


DEFAULT_FETCH_LIMITS = Pace()


def fetch_runs(
    runs: DataFrame,
    endpoint: Endpoint | BulkEndpoint,
    pages_path: str,
    pace: Pace = DEFAULT_FETCH_LIMITS,
) -> DataFrame:
    """Fetch each run through its first short page, append the responses to ``pages_path`` and return them.

    Runs start at ``resume_offset`` if that column exists, otherwise at 0. A failed or malformed page is still saved
    and stops its lane. The job then fails, but only after all other responses in the wave are saved.
    """
    start_expr = "resume_offset" if "resume_offset" in runs.columns else "0L"
    cursors, metrics = materialize_with_metrics(
        runs.selectExpr(
            "run_id",
            "data_year",
            "filter_field",
            "filter_value",
            "page_size",
            f"{start_expr} AS start",
        ),
        refused=f"count_if(page_size NOT BETWEEN 1 AND {MAX_PAGE_SIZE})",
    )
    if metrics["refused"]:
        raise ValueError(f"page sizes must be from 1 to {MAX_PAGE_SIZE}")

    first_id = next_id = _next_page_id(runs.sparkSession, pages_path)
    while True:
        lanes = ceil(
            pace.concurrency / min(max(metrics["row_count"], 1), pace.runs_per_wave)
        )
        responses, observation = observe_metrics(
            _fetch_round(cursors, endpoint, pace, lanes, next_id),
            last_id="max(page_id)",
        )
        responses.write.mode("append").options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
            pages_path
        )

        saved_pages = _read_pages_since(runs.sparkSession, pages_path, next_id)
        cursors, metrics = materialize_with_metrics(
            _advance_cursors(cursors, saved_pages), failures="count_if(failed)"
        )
        if metrics["failures"]:
            raise PageError(
                f"{metrics['failures']} runs met a failed page; all responses are saved in {pages_path}"
            )
        if not metrics["row_count"]:
            return _read_pages_since(runs.sparkSession, pages_path, first_id)
        next_id = observation.get["last_id"] + 1


def scan_slice(
    spark: SparkSession,
    endpoint: Endpoint | BulkEndpoint,
    data_slice: Slice,
    schema: StructType | None = None,
    page_size: int = MAX_PAGE_SIZE,
    pace: Pace = DEFAULT_FETCH_LIMITS,
) -> DataFrame:
    """Fetch all raw records in a slice. Without a ``schema``, every observed key becomes a string column."""
    pages = fetch_runs(
        create_slice_runs(spark, [data_slice], page_size),
        endpoint,
        new_scratch_dir(spark, "pages"),
        pace,
    )
    last_offset = (
        pages.where(f"records < {page_size}").agg(F.min("page_offset")).scalar()
    )
    pages_in_range = pages.where(col("page_offset") <= last_offset)
    if schema is None:
        schema = build_string_schema(
            column_names(record_keys(pages_in_range).orderBy("place", "key_name"))
        )
    records = pages_in_range.select(
        inline(page_records(build_string_schema(schema.names)))
    )
    return records.withColumns(
        {field.name: col(quoted(field.name)).cast(field.dataType) for field in schema}
    )


def create_slice_runs(
    spark: SparkSession, slices: Sequence[Slice], page_size: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Create one run per slice, numbered from 0, for an API with a single release."""
    filters = [
        struct(lit(s.field).alias("field"), lit(s.value).alias("value")) for s in slices
    ]
    return (
        spark.range(1, numPartitions=1)
        .select(posexplode(array(*filters)).alias("place", "slice"))
        .selectExpr(
            "bigint(place) AS run_id",
            "int(NULL) AS data_year",
            "slice.field AS filter_field",
            "slice.value AS filter_value",
            f"{page_size:d} AS page_size",
        )
    )


def fetch_first_records(endpoint: Endpoint, count: int) -> list[dict[str, Any]]:
    """Fetch the first ``count`` unfiltered records in a single request."""
    request = PageRequest(None, None, count, 0)
    return _parse_response(endpoint(request), request)


def _fetch_round(
    cursors: DataFrame,
    endpoint: Endpoint | BulkEndpoint,
    pace: Pace,
    lanes: int,
    first_id: int,
) -> DataFrame:
    runs = cursors.orderBy("run_id").limit(pace.runs_per_wave)
    if isinstance(endpoint, BulkEndpoint):
        requests = runs.selectExpr(
            "*", f"explode(sequence(0L, {lanes * pace.pages_per_lane - 1})) AS number"
        )
        raw_responses = endpoint.answer(
            requests.selectExpr("*", "start + number * page_size AS page_offset")
        )
        responses = raw_responses.withColumns(
            {"fetched_at": current_timestamp(), "records": page_length()}
        )
    else:
        fetch = partial(
            _fetch_partition,
            endpoint=endpoint,
            lanes=lanes,
            pages_per_lane=pace.pages_per_lane,
        )
        run_lanes = runs.selectExpr("*", f"explode(sequence(0, {lanes - 1})) AS lane")
        responses = run_lanes.repartition(pace.concurrency).mapInArrow(
            fetch, _RESPONSE_SCHEMA
        )
    return responses.selectExpr(
        f"{first_id}L + monotonically_increasing_id() AS page_id",
        *_RESPONSE_SCHEMA.names,
    )


def _advance_cursors(cursors: DataFrame, saved_pages: DataFrame) -> DataFrame:
    """Return the cursors of unfinished runs, advanced past this wave's pages and with a ``failed`` flag.

    Runs outside the wave keep their offsets. Lanes may overshoot a run's last page, so failures past it are ignored.
    """
    progress = (
        saved_pages.join(cursors.select("run_id", "page_size"), "run_id")
        .groupBy("run_id")
        .agg(
            *named_exprs(
                pages="count(*)",
                first_short="min(page_offset) FILTER (WHERE records < page_size)",
                first_failure="min(page_offset) FILTER (WHERE records IS NULL)",
            )
        )
    )
    updates = {
        "start": expr("start + page_size * coalesce(pages, 0)"),
        "failed": isnotnull("first_failure"),
    }
    return (
        cursors.join(progress, "run_id", "left")
        .where("first_short IS NULL OR first_failure < first_short")
        .withColumns(updates)
        .drop("pages", "first_short", "first_failure")
    )


def _read_pages_since(spark: SparkSession, pages_path: str, page_id: int) -> DataFrame:
    return (
        spark.read.schema(SAVED_PAGES_SCHEMA)
        .parquet(pages_path)
        .where(f"page_id >= {page_id}")
    )


def _next_page_id(spark: SparkSession, pages_path: str) -> int:
    """Return an id greater than all saved ids, so new responses supersede older ones at the same offset."""
    if not files.exists(spark, pages_path):
        return 0
    return (
        _read_pages_since(spark, pages_path, 0)
        .selectExpr("coalesce(max(page_id) + 1, 0)")
        .first()[0]
    )


def _fetch_partition(
    batches: Iterator[pa.RecordBatch],
    endpoint: Endpoint,
    lanes: int,
    pages_per_lane: int,
) -> Iterator[pa.RecordBatch]:
    responses, buffered_size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            for response in _fetch_pages(
                endpoint, row, range(row["lane"], lanes * pages_per_lane, lanes)
            ):
                responses.append(response)
                buffered_size += len(response["body"] or "")
                if buffered_size >= _BYTES_PER_ARROW_BATCH:
                    yield pa.RecordBatch.from_pylist(responses, _ARROW_RESPONSE_SCHEMA)
                    responses, buffered_size = [], 0
    yield pa.RecordBatch.from_pylist(responses, _ARROW_RESPONSE_SCHEMA)


def _fetch_pages(
    endpoint: Endpoint, run: dict[str, Any], page_numbers: range
) -> Iterator[dict[str, Any]]:
    for page_number in page_numbers:
        offset = run["start"] + page_number * run["page_size"]
        request = PageRequest(
            run["filter_field"],
            run["filter_value"],
            run["page_size"],
            offset,
            run["data_year"],
        )
        status, body, record_count = 200, None, None
        try:
            body = endpoint(request)
            record_count = len(_parse_response(body, request))
        except PageError as error:
            status = error.status
        yield {
            "run_id": run["run_id"],
            "page_offset": offset,
            "http_status": status,
            "fetched_at": datetime.now(timezone.utc),
            "body": body,
            "records": record_count,
        }
        if record_count is None or record_count < request.size:
            return


def _parse_response(body: str, request: PageRequest) -> list[dict[str, Any]]:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        records = json.loads(body, parse_constant=reject_constant)
    except ValueError as error:
        raise PageError(f"the answer to {request} is not JSON", 200) from error
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        raise PageError(f"the answer to {request} is not an array of records", 200)
    return records
