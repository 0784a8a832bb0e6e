"""Incrementally merge corrections and withdrawals into the warehouse table, avoiding a full reload."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimloom import files
from claimloom.functions.aggregates import named_exprs
from claimloom.operators.lookup import Lookup, lookup_join, make_lookup
from claimloom.operators.revisions import (
    PRECEDENCE,
    get_accepted_revisions,
    get_latest_revisions,
    get_rejected_revisions,
)
from claimloom.schema import RECORD_KEY
from claimloom.sinks.bucketed import BucketedTable
from claimloom.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

_VERSION_EXPR = f"struct({', '.join(PRECEDENCE)})"


@dataclass(frozen=True)
class MergeResult:
    """The merged ``table`` and the counts of record keys inserted, updated and deleted by this run."""

    table: DataFrame
    inserted: int
    updated: int
    deleted: int


def merge_revisions(
    revisions_df: DataFrame,
    initial_df: DataFrame,
    table_path: str,
    quarantine_path: str,
) -> MergeResult:
    """Upsert the latest revision of each record key, seeding the table from ``initial_df`` if it does not exist.

    The table stores each key's latest revision, with withdrawals as tombstones, and applies only newer ones. Revisions
    can therefore arrive out of order and across any number of batches. Only buckets with changed keys are rewritten.
    """
    revision_defaults = named_exprs(
        revision_id="bigint(NULL)", published_at="timestamp(NULL)", withdrawn="false"
    )
    table, latest_df, _ = run_concurrently(
        revisions_df.sparkSession,
        lambda: BucketedTable.open(
            table_path, RECORD_KEY, initial_df.select("*", *revision_defaults)
        ),
        lambda: materialize(get_latest_revisions(get_accepted_revisions(revisions_df))),
        lambda: _add_to_quarantine(
            get_rejected_revisions(revisions_df).distinct(), quarantine_path
        ),
    )
    outdated_keys = _find_outdated_keys(
        table.read(table.parts_of(latest_df)), latest_df
    )
    if buckets := table.parts_of(outdated_keys.rows):
        unchanged_df = lookup_join(table.read(buckets), outdated_keys, "anti")
        updates_df = lookup_join(latest_df, outdated_keys, "semi")
        table.replace(
            buckets, unchanged_df.unionByName(updates_df.select(*unchanged_df.columns))
        )

    result = MergeResult(
        get_current_records(table),
        *(
            outdated_keys.metrics[metric]
            for metric in ("inserted", "updated", "deleted")
        ),
    )
    log.info(
        "inserted %d, updated %d and deleted %d record keys",
        result.inserted,
        result.updated,
        result.deleted,
    )
    return result


def get_current_records(table: BucketedTable) -> DataFrame:
    """Return a merged table's non-withdrawn records, each with its ``revision_id`` (null if never revised)."""
    return table.read().filter("NOT withdrawn").drop("published_at", "withdrawn")


def _find_outdated_keys(target_df: DataFrame, latest_df: DataFrame) -> Lookup:
    """Return the keys whose incoming revision is newer than any stored one, with insert, update and delete counts."""
    incoming_versions = make_lookup(
        latest_df.select(
            *RECORD_KEY, *named_exprs(offered=_VERSION_EXPR, withdraws="withdrawn")
        ),
        RECORD_KEY,
    )
    stored_versions_df = (
        lookup_join(target_df, incoming_versions, "semi")
        .groupBy(*RECORD_KEY)
        .agg(
            *named_exprs(
                held=f"max({_VERSION_EXPR}) FILTER (WHERE revision_id IS NOT NULL)",
                present="any(NOT withdrawn)",
            )
        )
    )
    newer_df = incoming_versions.rows.join(
        stored_versions_df, list(RECORD_KEY), "left"
    ).filter("held IS NULL OR offered > held")
    return make_lookup(
        newer_df.selectExpr(*RECORD_KEY, "withdraws", "present IS TRUE AS present"),
        RECORD_KEY,
        inserted="count_if(NOT present AND NOT withdraws)",
        updated="count_if(present AND NOT withdraws)",
        deleted="count_if(present AND withdraws)",
    )


def _add_to_quarantine(rejected_df: DataFrame, path: str) -> None:
    spark = rejected_df.sparkSession
    if files.exists(spark, path):
        rejected_df = rejected_df.join(
            spark.read.schema(rejected_df.schema).parquet(path), "revision_id", "anti"
        )
    rejected_df.write.mode("append").parquet(path)
