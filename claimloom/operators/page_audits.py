"""Audits of API responses: schema profiling, page overlap and completeness.

``fields`` lists a record's JSON keys exactly as the API returns them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, explode, expr, posexplode_outer

from claimloom.functions.aggregates import named_exprs
from claimloom.functions.json_pages import page_maps, page_records
from claimloom.functions.text import fingerprint_sql, quoted
from claimloom.operators.extracts import latest_good_pages, run_lookup
from claimloom.operators.lookup import lookup_join
from claimloom.operators.slices import FILTER_COLUMNS, join_slices
from claimloom.schema import FLAG_MARKER, RECORD_FIELDS, YEAR, build_string_schema
from claimloom.sources.pages import answered_once, records_of


def _explode_record_keys() -> Column:
    """Explode a record's distinct keys, prepending a null sentinel key used to count records."""
    return expr(
        "explode(array_prepend(array_distinct(map_keys(record)), NULL)) AS key_name"
    )


def page_key_profile(
    runs: DataFrame, pages: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Count how often each observed JSON key is present, null or absent, per release year."""
    records = lookup_join(answered_once(pages), run_lookup(runs, YEAR)).select(
        YEAR, "fetched_at", explode(page_maps()).alias("record")
    )
    null_keys = expr(
        "transform(filter(map_entries(record), entry -> entry.value IS NULL), entry -> entry.key)"
    )
    total_records = F.max("records_with_key").over(Window.partitionBy(YEAR))
    return (
        records.withColumn("null_keys", null_keys)
        .select(YEAR, "fetched_at", "null_keys", _explode_record_keys())
        .groupBy(YEAR, "key_name")
        .agg(
            *named_exprs(
                records_with_key="count(*)",
                null_values="count_if(array_contains(null_keys, key_name))",
                first_seen="min(fetched_at)",
            )
        )
        .select(
            YEAR,
            "key_name",
            "records_with_key",
            "null_values",
            (total_records - col("records_with_key")).alias("records_without_key"),
            col("key_name").isin(*fields).alias("is_known"),
            col("key_name").contains(FLAG_MARKER).alias("is_suppression_flag"),
            "first_seen",
        )
        .filter("key_name IS NOT NULL")
    )


def page_overlap(pages: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Count each run's pages, records, distinct records and records returned at multiple offsets."""
    fingerprint = expr(
        f"record -> {fingerprint_sql(f'record.{quoted(field)}' for field in fields)}"
    )
    fingerprints = call_function(
        "transform", page_records(build_string_schema(fields)), fingerprint
    )
    return (
        latest_good_pages(pages.withColumn("records", fingerprints))
        .select(
            "run_id",
            "page_offset",
            posexplode_outer("records").alias("position", "record"),
        )
        .groupBy("run_id", "record")
        .agg(
            *named_exprs(
                pages_opened="count_if(coalesce(position, 0) = 0)",
                copies="count(position)",
                overlaps="min(page_offset) < max(page_offset)",
            )
        )
        .groupBy("run_id")
        .agg(
            *named_exprs(
                pages="sum(pages_opened)",
                records="sum(copies)",
                distinct_records="count(record)",
                overlapping_records="count_if(overlaps AND record IS NOT NULL)",
            )
        )
    )


def extract_completeness(
    runs: DataFrame,
    pages: DataFrame,
    source: DataFrame,
    fields: Sequence[str] = RECORD_FIELDS,
) -> DataFrame:
    """Compare the distinct source records with the fetched records, per year and filter."""
    request_keys = (YEAR, *FILTER_COLUMNS)
    fingerprint = f"{fingerprint_sql(map(quoted, fields))} AS record"
    requests = runs.select(*request_keys).distinct()
    expected = join_slices(source, requests, also_on=[YEAR])
    fetched = records_of(
        lookup_join(pages, run_lookup(runs, *request_keys)), request_keys, fields
    )
    return (
        expected.selectExpr(
            *request_keys, fingerprint, "true AS expected", "false AS fetched"
        )
        .union(fetched.selectExpr(*request_keys, fingerprint, "false", "true"))
        .union(runs.selectExpr(*request_keys, "NULL", "false", "false"))
        .groupBy(*request_keys, "record")
        .agg(*named_exprs(expected="max(expected)", fetched="max(fetched)"))
        .groupBy(*request_keys)
        .agg(
            *named_exprs(
                expected_records="count_if(expected)",
                fetched_records="count_if(fetched)",
                missing_records="count_if(expected AND NOT fetched)",
                unexpected_records="count_if(fetched AND NOT expected)",
            )
        )
    )
