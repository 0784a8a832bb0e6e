"""Incrementally refresh a table from overlapping extracts, with each finished run replacing its own slice."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit, struct

from claimloom.functions.aggregates import named_exprs
from claimloom.functions.json_pages import value_sql
from claimloom.operators.cleaning import flag_suppressed, normalize
from claimloom.operators.extracts import pool_finished_runs, run_lookup
from claimloom.operators.filters import get_release_years
from claimloom.operators.lookup import Lookup, lookup_join, make_lookup
from claimloom.operators.slices import FILTER_COLUMNS
from claimloom.schema import CLEAN_RECORDS, RECORD_FIELDS, YEAR
from claimloom.sinks.bucketed import BucketedTable
from claimloom.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_RUN_COLUMNS = ("run_id", YEAR, *FILTER_COLUMNS, "started_at")
_VERSION_EXPR = "struct(started_at, run_id)"


@dataclass(frozen=True)
class RefreshResult:
    """The refreshed ``table`` and the skipped runs (``idle_runs``), whose ``reason`` is ``unfinished`` or ``empty``."""

    table: DataFrame
    idle_runs: DataFrame


def refresh_slices(
    runs: DataFrame, pages: DataFrame, table_path: str, buckets: int = 16
) -> RefreshResult:
    """Merge new finished runs into the table, with the same result as applying all runs in start-time order.

    Within its year, a run supersedes earlier records that were fetched with the same filter or whose raw value matches
    its filter. The table therefore stores each clean record's raw variants in ``spellings``, plus one marker row with
    null ``spellings`` per applied run, so late-arriving runs can be superseded too. Only buckets that contain changed
    runs are rewritten.
    """
    all_runs = run_lookup(runs, *_RUN_COLUMNS[1:], "page_size")
    pool = pool_finished_runs(
        all_runs,
        pages,
        lambda records: records.selectExpr("*", *map(value_sql, RECORD_FIELDS)),
    )
    run_status = lookup_join(all_runs.rows, pool.finished, "left")
    reason_expr = "if(run_records = 0, 'empty', 'unfinished') AS reason"
    skipped_runs, metrics = materialize_with_metrics(
        run_status.filter("nvl(run_records, 0) = 0").selectExpr(
            *_RUN_COLUMNS, reason_expr
        )
    )
    if metrics["row_count"]:
        log.warning(
            "%d runs are unfinished or empty, and change nothing", metrics["row_count"]
        )

    incoming_df = pool.records.select(*_RUN_COLUMNS, *RECORD_FIELDS)
    table = BucketedTable.open(
        table_path, ["run_id"], _clean_records(incoming_df).limit(0), buckets
    )
    applied_runs = table.read().filter("spellings IS NULL").select(*_RUN_COLUMNS)
    new_runs = make_lookup(
        run_status.filter("run_records > 0")
        .select(*_RUN_COLUMNS)
        .join(applied_runs, "run_id", "anti"),
        ["run_id"],
    )
    if new_runs.metrics["row_count"]:
        latest_runs = _get_latest_runs(applied_runs.unionByName(new_runs.rows))
        stored_df = _restore_raw_records(
            table.read().filter(col(YEAR).isin(get_release_years(new_runs.rows)))
        )
        affected_parts = table.parts_of(
            _flag_superseded(stored_df, latest_runs)
            .filter("displaced")
            .select(*_RUN_COLUMNS)
            .unionByName(new_runs.rows)
        )
        current_df = table.read(affected_parts)
        records = _flag_superseded(
            _restore_raw_records(current_df).unionByName(
                lookup_join(incoming_df, new_runs, "semi")
            ),
            latest_runs,
        ).filter("NOT displaced")
        run_markers = (
            current_df.filter("spellings IS NULL")
            .select(*_RUN_COLUMNS)
            .unionByName(new_runs.rows)
        )
        table.replace(
            affected_parts,
            materialize(
                _clean_records(records).unionByName(
                    run_markers, allowMissingColumns=True
                )
            ),
        )
    return RefreshResult(
        table.read()
        .filter("spellings IS NOT NULL")
        .select(*CLEAN_RECORDS.names, "run_id"),
        skipped_runs,
    )


def _get_latest_runs(runs: DataFrame) -> Lookup:
    """Return the latest run per year and filter, with a ``fields`` metric listing the record fields used in filters."""
    known_fields = ", ".join(f"'{field}'" for field in RECORD_FIELDS)
    return make_lookup(
        runs.groupBy(YEAR, *FILTER_COLUMNS)
        .agg(*named_exprs(newest=f"max({_VERSION_EXPR})"))
        .dropna(),
        [YEAR, *FILTER_COLUMNS],
        fields=f"concat_ws(' ', collect_set(if(filter_field IN ({known_fields}), filter_field, NULL)))",
    )


def _flag_superseded(raw_df: DataFrame, latest_runs: Lookup) -> DataFrame:
    """Add a ``displaced`` flag, true if a newer run used the same filter or a filter that matches the record."""

    def build_field_lookup(field: str) -> Lookup:
        field_runs = latest_runs.rows.filter(col("filter_field") == field)
        return replace(
            latest_runs,
            rows=field_runs.selectExpr(YEAR, f"filter_value AS {field}", "newest"),
            keys=(YEAR, field),
        )

    flagged_df = raw_df.withColumn("displaced", lit(False))
    for lookup in [
        latest_runs,
        *map(build_field_lookup, latest_runs.metrics["fields"].split()),
    ]:
        is_superseded = expr(f"displaced OR (newest > {_VERSION_EXPR}) IS TRUE")
        flagged_df = (
            lookup_join(flagged_df, lookup, "left")
            .withColumn("displaced", is_superseded)
            .drop("newest")
        )
    return flagged_df


def _clean_records(raw_df: DataFrame) -> DataFrame:
    records = flag_suppressed(
        normalize(raw_df.withColumn("spelling", struct(*RECORD_FIELDS)))
    )
    return records.groupBy(*dict.fromkeys([*CLEAN_RECORDS.names, *_RUN_COLUMNS])).agg(
        *named_exprs(spellings="collect_set(spelling)")
    )


def _restore_raw_records(stored_df: DataFrame) -> DataFrame:
    return stored_df.select(*_RUN_COLUMNS, inline("spellings"))
