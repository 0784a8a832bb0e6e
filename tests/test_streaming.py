"""Tests for streaming jobs with incremental input, failures and restarts."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from claimloom.plans.sql import statement
from claimloom.schema import CLAIMS, PAGES, REVISIONS, RUNS, STATE
from claimloom.sinks.bucketed import BucketedTable
from claimloom.sources.tables import TABLE_SCHEMAS, read_table, stream_files, table_path
from claimloom.streaming import pages, revisions
from claimloom.streaming.tables import DELETED, AppendTable, UpsertTable
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.faults import stopping
from tests.rows import (
    append_parquet_file,
    to_dataframe,
    make_page,
    make_raw_record,
    make_revision,
    run,
    make_staged_record,
)

APPENDED = (AppendTable, "append")
UPSERTED = (UpsertTable, "upsert")

# Plan name -> (job, streaming source and lookup tables, write after which a failure is injected).
STREAMS = {
    "stream_page_ingest": (
        pages.ingest_pages,
        ["api_pages", "extract_runs"],
        (*APPENDED, 1),
    ),
    "stream_run_completion": (
        pages.track_run_completion,
        ["api_pages", "extract_runs"],
        (*UPSERTED, 1),
    ),
    "stream_fetch_health": (pages.watch_fetch_health, ["api_pages"], (*UPSERTED, 1)),
    "stream_revision_upsert": (
        revisions.upsert_revisions,
        ["record_revisions"],
        (*UPSERTED, 2),
    ),
    "stream_cost_by_state": (
        revisions.track_cost_by_state,
        ["record_revisions", "staged_records"],
        (*UPSERTED, 2),
    ),
    "stream_revision_monitor": (
        revisions.monitor_revisions,
        ["record_revisions"],
        (*UPSERTED, 1),
    ),
    "stream_price_alerts": (
        revisions.raise_price_alerts,
        ["record_revisions", "staged_records"],
        (*APPENDED, 1),
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_uncommitted_batch_is_applied_exactly_once_after_restart(
    spark, odd_dir, tmp_path, name
):
    job, (source_table, *lookup_tables), failure_point = STREAMS[name]
    first_file, *remaining_files = sorted(
        Path(table_path(odd_dir, source_table)).iterdir()
    )
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def process_files(*paths):
        for path in paths:
            shutil.copy(path, input_dir)
        stream = stream_files(
            spark, str(input_dir), TABLE_SCHEMAS[source_table], bytes_per_batch=1
        )
        return job(
            stream,
            *(read_table(spark, odd_dir, table) for table in lookup_tables),
            str(tmp_path / "output"),
        )

    process_files(first_file)
    with stopping(*failure_point), pytest.raises(StreamingQueryException, match="Stop"):
        process_files(*remaining_files)
    assert_matches_sql(process_files(), odd_dir, statement(name))


@pytest.fixture
def arrive(spark, tmp_path):
    def append_and_stream(rows, schema):
        append_parquet_file(tmp_path / "arrivals", rows, schema)
        return stream_files(spark, str(tmp_path / "arrivals"), schema)

    return append_and_stream


def test_later_response_updates_or_retracts_completed_run(spark, tmp_path, arrive):
    def process_responses(*responses):
        completed_df = pages.track_run_completion(
            arrive(responses, PAGES), to_dataframe(spark, [run(1)], RUNS), str(tmp_path)
        )
        return collect_rows(completed_df.select("pages", "records"))

    assert process_responses(make_page(5, 1, 0, [make_raw_record()])) == [(1, 1)]
    assert (
        process_responses(make_page(7, 1, 0, [make_raw_record(), make_raw_record()]))
        == []
    )
    assert process_responses(make_page(6, 1, 0, []), make_page(8, 1, 2, [])) == [(2, 2)]


def test_late_revision_does_not_undo_delete_and_invalid_revision_is_quarantined_once(
    spark, tmp_path, arrive
):
    def process_revisions(*rows):
        stream = arrive([*rows, make_revision(9, hour=0, npi="")], REVISIONS)
        return collect_rows(
            revisions.upsert_revisions(stream, str(tmp_path)).select(CLAIMS)
        )

    assert process_revisions(make_revision(1, hour=1, claims="11")) == [(11,)]
    assert process_revisions(make_revision(2, hour=3, withdrawn=True)) == []
    assert process_revisions(make_revision(3, hour=2, claims="22")) == []
    quarantine = UpsertTable(spark, str(tmp_path / "quarantine"), ["revision_id"])
    assert collect_rows(quarantine.read().select("revision_id")) == [(9,)]


def test_record_that_changes_state_is_subtracted_from_previous_totals(
    spark, tmp_path, arrive
):
    staged_df = to_dataframe(
        spark,
        [
            make_staged_record(),
            make_staged_record(),
            make_staged_record(npi="2", claims=None, cost=None, is_suppressed=False),
        ],
    )

    def process_revisions(*rows):
        totals_df = revisions.track_cost_by_state(
            arrive(rows, REVISIONS), staged_df, str(tmp_path)
        )
        return totals_df.select(STATE, "num_records", "total_claims", "total_cost")

    null_totals_row = ("MD", 1, None, None)
    assert_same_rows(
        process_revisions(make_revision(1, hour=1, state="TX", cost="7")),
        [null_totals_row, ("TX", 1, 20, 7)],
    )
    assert_same_rows(
        process_revisions(make_revision(2, hour=2, state=None, cost="0")),
        [null_totals_row, (None, 1, 20, 0)],
    )


def test_exactly_three_times_the_baseline_raises_no_alert(spark, tmp_path, arrive):
    staged_df = to_dataframe(
        spark,
        [
            make_staged_record(brand=str(cents), claims=7, cost=cents / 100)
            for cents in range(1, 60)
        ],
    )
    at_threshold = [
        make_revision(cents, 0, brand=str(cents), claims="21", cost=f"{9 * cents}e-2")
        for cents in range(1, 60)
    ]
    stream = arrive(
        [*at_threshold, make_revision(99, 0, brand="1", claims="21", cost="0.10")],
        REVISIONS,
    )
    assert collect_rows(
        revisions.raise_price_alerts(stream, staged_df, str(tmp_path)).select(
            "revision_id"
        )
    ) == [(99,)]


def test_invalid_responses_are_quarantined_with_reason(spark, tmp_path, arrive):
    responses = [
        make_page(1, 1, 0, [make_raw_record()]),
        make_page(2, 1, 0, "["),
        make_page(3, 1, 0, None, status=None),
        make_page(4, 9, 0, [make_raw_record()]),
    ]
    assert (
        pages.ingest_pages(
            arrive(responses * 2, PAGES),
            to_dataframe(spark, [run(1)], RUNS),
            str(tmp_path),
        ).count()
        == 1
    )
    quarantine = UpsertTable(spark, str(tmp_path / "quarantine"), ["page_id"])
    reasons_df = quarantine.read().select("page_id", "reason")
    assert_same_rows(reasons_df, [(2, "bad_body"), (3, "timeout"), (4, "unknown_run")])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_upsert_table_compacts_changes_into_snapshots_and_ignores_partial_batches(
    spark, tmp_path
):
    def make_change_df(key, value):
        return spark.sql(
            f"SELECT {key} AS key, int({value}) AS value, {value} IS NULL AS {DELETED}"
        )

    table = UpsertTable(spark, str(tmp_path), ["key"], compact_every=3)
    UpsertTable(spark, str(tmp_path), ["key"]).upsert(make_change_df(1, 10), 0)
    for batch_id, row in enumerate([(2, 20), (1, 11), (2, "NULL")], start=1):
        table.upsert(make_change_df(*row), batch_id)
    assert_same_rows(table.read(before=3), [(1, 11), (2, 20)])
    table.upsert(make_change_df(3, 30), 4)
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    make_change_df(4, 40).write.options(**no_success_marker).parquet(
        str(tmp_path / "changes" / "batch=5")
    )

    reader = UpsertTable(spark, str(tmp_path), ["key"])
    assert_same_rows(reader.read(), [(1, 11), (3, 30)])
    assert len(reader.read().inputFiles()) == 2
    assert {batch_dir.name for batch_dir in (tmp_path / "changes").iterdir()} == {
        "batch=0",
        "batch=4",
        "batch=5",
    }
    assert reader.superseded() == [f"{tmp_path}/changes/batch=0"]


def test_append_table_compacts_committed_batches_without_duplicates(spark, tmp_path):
    def append_batches(*batch_ids):
        writer = AppendTable(spark, str(tmp_path), compact_every=2)
        for batch_id in batch_ids:
            writer.append(spark.sql(f"SELECT {batch_id} AS value"), batch_id)

    append_batches(0, 1)
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.sql("SELECT 0 AS value").write.options(**no_success_marker).parquet(
        str(tmp_path / "bundles" / "batch=1")
    )
    reader = AppendTable(spark, str(tmp_path))
    assert_same_rows(reader.read(), [(0,), (1,)])

    append_batches(1, 2, 3, 4)
    append_batches(4)
    assert_same_rows(reader.read(), [(value,) for value in range(5)])
    assert {path.name for path in tmp_path.iterdir()} == {
        "batch=0",
        "batch=1",
        "batch=4",
        "bundles",
    }
    assert reader.superseded() == [f"{tmp_path}/batch=0", f"{tmp_path}/batch=1"]


def test_ingest_state_store_holds_digests_instead_of_records(spark, tmp_path, arrive):
    pages.ingest_pages(
        arrive([make_page(1, 1, 0, [make_raw_record(), make_raw_record()])], PAGES),
        to_dataframe(spark, [run(1)], RUNS),
        str(tmp_path),
    )
    state_schemas = b"".join(
        path.read_bytes()
        for path in (tmp_path / "checkpoints" / "records").rglob("schema")
    )
    assert b"_digest" in state_schemas and CLAIMS.encode() not in state_schemas


def test_single_key_batch_reads_only_matching_bucket(spark, tmp_path, arrive):
    staged_df = to_dataframe(
        spark, [make_staged_record(npi=str(npi)) for npi in range(100)]
    )
    output_dir = tmp_path / "output"
    revisions.track_cost_by_state(arrive([], REVISIONS), staged_df, str(output_dir))
    (matching_bucket,) = BucketedTable.find(spark, f"{output_dir}/loaded").parts_of(
        staged_df.filter("prscrbr_npi = '7'")
    )
    other_bucket_files = [
        path
        for path in (output_dir / "loaded").rglob("*.parquet")
        if path.parent.name != f"part={matching_bucket}"
    ]
    for path in other_bucket_files:
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"unreadable")
    stream = arrive([make_revision(1, hour=1, npi="7", claims="25")], REVISIONS)
    totals_df = revisions.track_cost_by_state(
        stream, staged_df.limit(0), str(output_dir)
    )
    assert len(other_bucket_files) == 7 and collect_rows(
        totals_df.select("num_records", "total_claims")
    ) == [(100, 2005)]
