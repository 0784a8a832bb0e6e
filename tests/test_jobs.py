"""Tests for batch job outputs, reporting, idempotency and failure recovery."""

import logging

import pytest

from claimloom import files
from claimloom.errors import EmptyExtractError, ReconciliationError
from claimloom.jobs import extract, load, quarantine
from claimloom.jobs.end_to_end import (
    SliceLoadConfig,
    load_slice,
    build_reconciliation_report,
)
from claimloom.jobs.explore import explore
from claimloom.jobs.fanout import fan_out_slices
from claimloom.jobs.intake import ingest_source
from claimloom.jobs.marts import refresh_dashboard
from claimloom.jobs.merge import merge_revisions
from claimloom.jobs.repair import repair_table
from claimloom.jobs.slice_refresh import refresh_slices
from claimloom.jobs.warehouse import analyse_table, load_and_analyse
from claimloom.jobs.yearly_load import load_years
from claimloom.operators.reconcile import reconcile_totals
from claimloom.operators.slices import Slice
from claimloom.schema import (
    CLAIMS,
    CLEAN_RECORDS,
    NPI,
    PAGES,
    RAW_RECORDS,
    REVISIONS,
    RUNS,
    SLICES,
    STATE,
    YEAR,
)
from claimloom.sinks.bucketed import BucketedTable
from claimloom.sinks.csv_snapshot import read_snapshot
from claimloom.sinks.parquet import write_and_read, write_dataset
from claimloom.sinks.partitioned import PartitionedTable
from tests.compare import assert_same_rows, collect_rows
from tests.faults import Stop, list_files, stopping
from tests.rows import (
    to_dataframe,
    make_page,
    make_raw_record,
    make_revision,
    run,
    make_staged_record,
)

DRUGX = Slice("gnrc_name", "Drugx")


@pytest.fixture
def source(spark):
    rows = [
        make_raw_record(),
        make_raw_record(claims="20.0"),
        make_raw_record(npi="2", claims=""),
        make_raw_record(year=2022),
        make_raw_record(drug="Other/Drug"),
    ]
    return to_dataframe(spark, rows, RAW_RECORDS)


def test_explore_reports_columns_and_a_sample(source, caplog):
    with caplog.at_level(logging.INFO, "claimloom"):
        result = explore(source, [DRUGX, Slice("region", "North")], sample_size=2)
    assert (result.columns, len(result.sample)) == (RAW_RECORDS.names, 2)
    assert "21 columns" in caplog.text
    assert_same_rows(
        result.sizes, [("*", "*", 5), ("gnrc_name", "Drugx", 4), ("region", "North", 0)]
    )


def test_slice_names_are_lowercase_path_safe_and_unique():
    assert DRUGX.name == "drugx"
    names = [
        Slice("gnrc_name", value).name
        for value in ("A b", "a/b", "a_b", "..", "", "_x", "é" * 999)
    ]
    assert len(set(names)) == len(names)
    assert all(
        name[0].isalnum() and name.replace("_", "").replace("-", "").isalnum()
        for name in names
    )


def test_extract_writes_raw_and_clean_outputs_and_reports_profile(
    spark, tmp_path, caplog
):
    runs = to_dataframe(spark, [run(1), run(2), run(3, value="Nothing")], RUNS)
    responses = [
        make_page(
            1,
            1,
            0,
            [make_raw_record() | {"new_key": "x"}, make_raw_record(claims=" 20 ")],
        ),
        make_page(2, 1, 2, [make_raw_record(npi=None)]),
        make_page(3, 2, 2, [make_raw_record(npi="after a gap")]),
        make_page(4, 3, 0, []),
    ]
    pages = to_dataframe(spark, responses, PAGES)
    output_dirs = (str(tmp_path / "raw"), str(tmp_path / "clean"))
    for _ in range(2):
        result = extract.extract_and_clean(runs, pages, DRUGX, *output_dirs)

    stored = result.stored
    profile = result.stored.profile
    assert (
        read_snapshot(
            spark, str(tmp_path / "raw" / "drugx_raw.csv"), RAW_RECORDS
        ).count()
        == profile.rows
        == 3
    )
    assert (
        spark.read.parquet(str(tmp_path / "clean" / "drugx_clean.parquet")).schema
        == CLEAN_RECORDS
    )
    assert (stored.clean.count(), stored.duplicates_dropped) == (2, 1)
    assert profile.null_counts[NPI] == 1 and CLAIMS not in profile.null_counts
    assert (profile.flag_columns, len(profile.sample)) == (
        ["ge65_sprsn_flag", "ge65_bene_sprsn_flag"],
        3,
    )
    assert collect_rows(result.failed_runs.select("run_id")) == [(2,)]
    assert collect_rows(result.unknown_keys) == [("new_key", 1)]
    assert "1 runs for" in caplog.text and "new_key" in caplog.text

    files_before = list_files(tmp_path)
    with pytest.raises(EmptyExtractError):
        extract.extract_and_clean(
            runs, pages.filter("page_id > 1"), DRUGX, *output_dirs
        )
    assert list_files(tmp_path) == files_before


def test_extract_lists_all_failed_runs_and_unknown_keys(spark, tmp_path):
    keys = [f"key_{i}" for i in range(25)]
    pages = to_dataframe(
        spark,
        [make_page(1, 25, 0, [make_raw_record() | dict.fromkeys(keys)])] * 2,
        PAGES,
    )
    extract.extract_and_clean(
        to_dataframe(spark, map(run, range(26)), RUNS),
        pages,
        DRUGX,
        str(tmp_path),
        str(tmp_path),
    )
    failed_runs_df = spark.read.parquet(f"{tmp_path}/drugx_failed_runs.parquet")
    assert_same_rows(
        failed_runs_df.select("run_id"), [(run_id,) for run_id in range(25)]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/drugx_unknown_keys.parquet"),
        [(key, 1) for key in keys],
    )


def test_load_failure_during_publish_preserves_existing_table(spark, tmp_path):
    def load_clean():
        return load.load_and_validate(
            spark, str(tmp_path / "clean"), str(tmp_path / "store"), "survivor", 1
        )

    write_dataset(
        to_dataframe(spark, [make_staged_record(npi="old")]), str(tmp_path / "clean")
    )
    load_clean()
    write_dataset(
        to_dataframe(spark, [make_staged_record(npi="new")]), str(tmp_path / "clean")
    )
    # Add a corrupt file to make the load fail.
    corrupt_file = tmp_path / "clean" / "part-99999.parquet"
    corrupt_file.write_bytes(b"not a Parquet file")
    with pytest.raises(Exception, match="part-99999"):
        load_clean()
    assert collect_rows(spark.table("survivor").select(NPI)) == [("old",)]
    corrupt_file.unlink()
    assert collect_rows(load_clean().table.select(NPI)) == [("new",)]


def test_end_to_end_reads_each_source_row_once(spark, source, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    load_slice(
        source.mapInArrow(count_rows, source.schema),
        SliceLoadConfig.under(str(tmp_path), DRUGX, "read_once"),
    )
    assert rows_read.value == 5


def test_analyses_run_on_existing_table_after_failed_load(spark, tmp_path):
    rows = [
        make_staged_record(cost=50),
        make_staged_record(npi="2", brand=None, claims=30, cost=None),
        make_staged_record(claims=None),
        make_staged_record(drug="NO"),
    ]
    records = to_dataframe(spark, rows)
    load_and_analyse(records, "DRUGX", str(tmp_path), "analysed")
    failing_df = records.filter("assert_true(tot_clms < 0, 'stopped') IS NULL")
    with pytest.raises(Exception, match="stopped"):
        load_and_analyse(failing_df, "DRUGX", str(tmp_path), "analysed")
    metrics = {
        row[:3]: row.value and float(row.value)
        for row in analyse_table(spark, "analysed").collect()
    }
    assert len(metrics) == 5 + 1 + 2 * 3 + 2 * 2
    assert (
        metrics["overview", 1, "pct_suppressed"],
        metrics["cost_per_claim", 1, "avg_cost_per_claim"],
    ) == (33.33, 1)
    assert [metrics["brands", rank, "total_cost"] for rank in (1, 2)] == [50, None]
    assert [metrics["top_records", rank, "tot_clms"] for rank in (1, 2)] == [30, 20]


def test_ingest_merges_schemas_across_files(spark, tmp_path):
    source_path = str(tmp_path / "source")
    spark.sql("SELECT explode(array('12', '12.0', '*')) AS Tot_Clms").write.parquet(
        source_path
    )
    spark.sql("SELECT '12' AS Tot_Clms, 7 AS batch_sprsn_flag").write.mode(
        "append"
    ).parquet(source_path)
    for _ in range(2):
        result = ingest_source(spark, source_path, str(tmp_path / "clean"))
    assert (result.profile.flag_columns, len(result.profile.sample)) == (
        ["batch_sprsn_flag"],
        3,
    )
    assert collect_rows(result.columns) == [
        ("Tot_Clms", 1, "parsed", "string", "bigint", 4, 0, 3, 1),
        ("batch_sprsn_flag", 2, "unlisted", "int", "int", 4, 3, 3, 2),
        ("is_suppressed", 3, "derived", None, "boolean", 4, None, 3, 0),
    ]


def test_slice_refresh_is_independent_of_run_order(spark, tmp_path):
    run_rows = [
        run(1, 9),
        run(2, 9, STATE, "MD"),
        run(3, 9, CLAIMS, "20.0"),
        run(4, 9, STATE, "TX"),
        run(5, 1),
    ]
    bodies = {
        1: [
            make_raw_record(npi="displaced"),
            make_raw_record(npi="twice", state="TX"),
            make_raw_record(npi="twice", state="TX", claims="20.0"),
        ],
        2: [make_raw_record(npi="displaced too", claims="20.0")],
        3: [make_raw_record(npi="newest")],
        4: [],
        5: [make_raw_record(npi="unfinished")],
    }
    runs = to_dataframe(spark, run_rows, RUNS)
    pages = to_dataframe(
        spark, [make_page(n, n, 0, body) for n, body in bodies.items()], PAGES
    )

    def apply_runs(folder, condition):
        return refresh_slices(runs.filter(condition), pages, str(tmp_path / folder))

    apply_runs("forwards", "run_id = 1")
    with stopping(files, "publish_note"), pytest.raises(Stop):
        apply_runs("forwards", "run_id > 1")
    assert apply_runs("forwards", "false").table.count() == 2
    apply_runs("backwards", "run_id > 1")
    for result in (
        apply_runs("backwards", "run_id = 1"),
        apply_runs("forwards", "run_id > 1"),
    ):
        assert_same_rows(
            result.table.select(NPI, "run_id"), [("twice", 1), ("newest", 3)]
        )

    files_before = list_files(tmp_path)
    assert_same_rows(
        apply_runs("forwards", "true").idle_runs.select("run_id", "reason"),
        [(4, "empty"), (5, "unfinished")],
    )
    assert list_files(tmp_path) == files_before


def test_load_is_idempotent_and_only_warns_on_row_count_mismatch(
    spark, tmp_path, caplog
):
    write_dataset(
        to_dataframe(spark, [make_staged_record(), make_staged_record(claims=None)]),
        str(tmp_path / "clean"),
    )
    for expected_rows, expected_warnings in ((2, 0), (3, 1)):
        result = load.load_and_validate(
            spark,
            str(tmp_path / "clean"),
            str(tmp_path / "store"),
            "twice",
            expected_rows,
        )
        assert (result.rows, result.columns, spark.table("twice").count()) == (2, 22, 2)
        assert caplog.text.count("were expected") == expected_warnings


def test_end_to_end_recovers_from_failure_in_any_stage(spark, source, tmp_path):
    config = SliceLoadConfig.under(str(tmp_path), DRUGX, "restarted")
    for stage in [
        (extract, "write_snapshot"),
        (extract, "write_and_read"),
        (load, "replace_table"),
    ]:
        with stopping(*stage), pytest.raises(Stop):
            load_slice(source, config)
    result = load_slice(source, config)

    assert_same_rows(
        result.ledger,
        [(2021, 3, 1, 2, 1, 20, 100, True), (2022, 1, 0, 1, 0, 20, 100, True)],
    )
    assert read_snapshot(spark, result.stored.raw_path, RAW_RECORDS).count() == 4
    assert collect_rows(
        result.load.checks.filter("metric = 'matches'").select("value")
    ) == [(1,)]

    files_before = list_files(tmp_path)
    with pytest.raises(EmptyExtractError):
        load_slice(source.filter("gnrc_name <> 'Drugx'"), config)
    assert (
        list_files(tmp_path) == files_before and spark.table("restarted").count() == 3
    )


def test_reconciliation_warns_on_one_cent_mismatch(spark, caplog):
    clean_df = to_dataframe(spark, [make_staged_record(cost=100)])
    loaded_df = to_dataframe(spark, [make_staged_record(cost=100.01)])
    assert collect_rows(
        build_reconciliation_report(clean_df, clean_df, loaded_df).select("reconciled")
    ) == [(False,)]
    mismatches = (
        reconcile_totals(clean_df, loaded_df)
        .filter("NOT matches")
        .select("scope", "metric")
    )
    assert_same_rows(
        mismatches, [("all", "total_drug_cost"), ("state", "total_drug_cost")]
    )
    assert "2 of 6 totals differ" in caplog.text


def test_fan_out_partitions_by_slice_and_overwrites_on_rerun(
    spark, source, tmp_path, caplog
):
    def make_slices(*values):
        rows = [
            {"slice_id": n, "filter_field": "gnrc_name", "filter_value": value}
            for n, value in enumerate(values)
        ]
        return to_dataframe(spark, rows, SLICES)

    def count_rows_by_partition():
        return {
            path.name: spark.read.parquet(str(path)).count()
            for path in tmp_path.glob("slice_id=*")
        }

    sizes = fan_out_slices(
        source, make_slices("Drugx", "..", "Other/Drug", "Drugx"), str(tmp_path)
    )
    assert count_rows_by_partition() == {
        "slice_id=0": 3,
        "slice_id=2": 1,
        "slice_id=3": 3,
    }
    assert "1 slices are empty" in caplog.text and collect_rows(
        sizes.filter("raw_rows = 0").select("slice_id")
    ) == [(1,)]
    fan_out_slices(source, make_slices("Other/Drug"), str(tmp_path))
    assert count_rows_by_partition() == {"slice_id=0": 1}


def test_dashboard_writes_one_dataset_per_chart_and_overwrites_on_rerun(
    spark, tmp_path
):
    for drug in ("OLD", "NEW"):
        refresh_dashboard(
            to_dataframe(spark, [make_staged_record(drug=drug)]), str(tmp_path)
        )
    for chart in ("cost_by_state", "claims_by_type", "brand_claim_share"):
        assert collect_rows(
            spark.read.parquet(str(tmp_path / f"chart={chart}")).select("gnrc_name")
        ) == [("NEW",)]


def test_yearly_load_overwrites_only_source_years_and_recovers_from_failure(
    spark, source, tmp_path
):
    initial_df = to_dataframe(
        spark, [make_staged_record(year=2020)] * 2 + [make_staged_record(npi="old")] * 5
    )
    table_path = tmp_path / "table"
    with stopping(PartitionedTable, "replace", after_calls=1), pytest.raises(Stop):
        load_years(source, initial_df, str(table_path))
    files_before = list_files(table_path / "data_year=2020")

    loaded_df = load_years(source, initial_df.limit(0), str(table_path))
    assert_same_rows(loaded_df.groupBy(YEAR).count(), [(2020, 2), (2021, 3), (2022, 1)])
    assert list_files(table_path / "data_year=2020") == files_before


def test_yearly_load_fails_on_row_count_mismatch(spark, source, tmp_path, monkeypatch):
    original_read = PartitionedTable.read
    monkeypatch.setattr(
        PartitionedTable,
        "read",
        lambda table: original_read(table).filter("NOT is_suppressed"),
    )
    with pytest.raises(ReconciliationError, match="2021 has 2 rows where 3"):
        load_years(source, to_dataframe(spark, []), str(tmp_path / "table"))


def test_merge_counts_changes_recovers_from_failure_and_is_idempotent(spark, tmp_path):
    initial_df = to_dataframe(
        spark,
        [make_staged_record(npi="updated")] * 2
        + [
            make_staged_record(npi="kept"),
            make_staged_record(npi="deleted", year=2020),
        ],
    )
    revisions = [
        make_revision(1, hour=5, npi="updated", claims="55"),
        make_revision(2, hour=4, npi="updated", withdrawn=True),
        make_revision(3, hour=1, npi="deleted", year=2020, withdrawn=True),
        make_revision(4, hour=1, npi="absent", withdrawn=True),
        make_revision(5, hour=1, npi="inserted", year=2019, claims=""),
        make_revision(6, hour=1, brand="\xa0"),
    ]
    merge_args = (
        to_dataframe(spark, revisions * 2, REVISIONS),
        initial_df,
        str(tmp_path / "table"),
        str(tmp_path / "rejected"),
    )
    expected = [("updated", 55, 1), ("kept", 20, None), ("inserted", None, 5)]

    with stopping(BucketedTable, "replace", after_calls=1), pytest.raises(Stop):
        merge_revisions(*merge_args)
    first = merge_revisions(*merge_args)
    assert (first.inserted, first.updated, first.deleted) == (1, 1, 1)
    assert_same_rows(first.table.select(NPI, CLAIMS, "revision_id"), expected)
    rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
    assert collect_rows(rejected_df.select("revision_id", "missing_key_columns")) == [
        (6, "brnd_name")
    ]

    files_before = list_files(tmp_path / "table")
    second = merge_revisions(*merge_args)
    assert (second.inserted, second.updated, second.deleted) == (0, 0, 0)
    assert list_files(tmp_path / "table") == files_before


def test_merge_is_independent_of_batch_order(spark, tmp_path):
    older_batch = [
        make_revision(revision_id, 1, npi=npi, claims="11")
        for revision_id, npi in enumerate(["", "a", "b", "c"], start=5)
    ]
    newer_batch = [
        make_revision(1, 2, npi="a", claims="99"),
        make_revision(2, 2, True, npi="b"),
        make_revision(3, 2, True, npi="c"),
    ]
    initial_df = to_dataframe(
        spark, [make_staged_record(npi="a"), make_staged_record(npi="b")]
    )
    for name, batches in {
        "in_order": (older_batch, newer_batch),
        "late": (newer_batch, older_batch),
    }.items():
        output_dirs = str(tmp_path / name), str(tmp_path / f"{name}_rejected")
        for batch in batches:
            result = merge_revisions(
                to_dataframe(spark, batch, REVISIONS), initial_df, *output_dirs
            )
        assert collect_rows(result.table.select(NPI, CLAIMS, "revision_id")) == [
            ("a", 99, 1)
        ]
        assert collect_rows(
            spark.read.parquet(output_dirs[1]).select("revision_id")
        ) == [(5,)]


def test_single_key_upsert_rewrites_one_bucket_once(spark, tmp_path):
    initial_df = to_dataframe(
        spark, [make_staged_record(npi=str(npi)) for npi in range(200)]
    )
    table_path = tmp_path / "table"
    files_before, files_after = (
        set(
            merge_revisions(
                to_dataframe(spark, rows, REVISIONS),
                initial_df,
                str(table_path),
                f"{tmp_path}/no",
            ).table.inputFiles()
        )
        for rows in ([], [make_revision(1, hour=0, npi="7")])
    )
    assert (
        len(files_before),
        len(files_before & files_after),
        len(list(table_path.rglob("*.parquet"))),
    ) == (8, 7, 9)


def test_load_quarantines_invalid_rows_and_detects_data_loss(
    source, tmp_path, monkeypatch
):
    for _ in range(2):
        result = quarantine.load_with_quarantine(source, str(tmp_path))
    assert (result.table.columns, result.table.count()) == (CLEAN_RECORDS.names, 3)
    assert collect_rows(result.quarantine.select(NPI, "reasons")) == [("2", "bad_npi")]

    monkeypatch.setattr(
        quarantine,
        "write_and_read",
        lambda *args: write_and_read(*args).filter("NOT is_suppressed"),
    )
    with pytest.raises(ReconciliationError):
        quarantine.load_with_quarantine(source, str(tmp_path))


def test_repair_rewrites_only_mismatched_partitions_and_is_idempotent(spark, tmp_path):
    matching_rows = [make_staged_record(state="MD"), make_staged_record(state="")]
    source_df = to_dataframe(
        spark,
        matching_rows
        + [
            make_staged_record(state=None, npi="1", cost=1),
            make_staged_record(state=None, cost=2),
            make_staged_record(state="md"),
        ],
    )
    loaded_df = to_dataframe(
        spark,
        matching_rows
        + [
            make_staged_record(state=None, npi="1", cost=2),
            make_staged_record(state=None, cost=1),
            make_staged_record(state="TX"),
        ],
    )
    table_path = tmp_path / "table"

    with stopping(PartitionedTable, "replace"), pytest.raises(Stop):
        repair_table(source_df, loaded_df, str(table_path))
    files_before = list_files(table_path)
    actions = repair_table(source_df, loaded_df, str(table_path)).drop(YEAR)
    expected = [
        ("MD", "kept", 1, 1),
        ("", "kept", 1, 1),
        (None, "replaced", 2, 2),
        ("md", "added", 0, 1),
    ]
    assert_same_rows(actions, [*expected, ("TX", "removed", 1, 0)])
    files_after = list_files(table_path)
    assert (
        len(
            {
                path.parent
                for path in files_before & files_after
                if path.suffix == ".parquet"
            }
        )
        == 2
    )

    assert collect_rows(
        repair_table(source_df, loaded_df, str(table_path)).select("action").distinct()
    ) == [("kept",)]
    assert list_files(table_path) == files_after


def test_repair_fails_if_the_table_still_differs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(PartitionedTable, "replace", lambda *args, **kwargs: None)
    with pytest.raises(ReconciliationError):
        repair_table(
            to_dataframe(spark, [make_staged_record()]),
            to_dataframe(spark, [make_staged_record()] * 2),
            str(tmp_path / "table"),
        )
