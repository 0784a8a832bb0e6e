"""Round-trip and failure recovery tests for snapshot, dataset and table sinks."""

import re
from itertools import product

import pyarrow as pa
import pytest

from claimloom import files
from claimloom.errors import JobError, MissingInputError
from claimloom.schema import YEAR
from claimloom.sinks.bucketed import BucketedTable
from claimloom.sinks.csv_snapshot import read_snapshot, write_snapshot
from claimloom.sinks.parquet import publish_dataset, write_dataset
from claimloom.sinks.partitioned import PartitionedTable
from claimloom.workspace import create_local_dir, materialize, new_scratch_dir
from tests.compare import assert_same_rows
from tests.faults import Stop, list_files, stopping


def make_numbers_df(spark, num_rows=6):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "id", "int(id % 3) AS part"
    )


def test_csv_snapshot_round_trips_and_overwrites_on_rerun(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        "a",
        "NULL",
        "\\N",
        "NaN",
        "007",
        '"',
        '""',
        "\\",
        '\\"',
        ",",
        "#x",
        "\ufeffa",
        "\x00",
    ]
    values += ["\n", "\r", "a\r\nb", "a\n", "\u2028", " é😀\t", "x" * 5000]
    pairs = list(product(values, repeat=2))
    df = spark.createDataFrame(pa.table(list(zip(*pairs)), ["a", "b"]))
    for _ in range(2):
        write_snapshot(df, str(tmp_path))
    assert_same_rows(read_snapshot(spark, str(tmp_path), df.schema), pairs)
    assert all(
        path.read_bytes().startswith(b"a,b\n") for path in tmp_path.glob("*.csv")
    )


def test_publish_rejects_missing_input_and_overlapping_paths(spark, tmp_path):
    clean_path = str(tmp_path / "clean")
    with pytest.raises(MissingInputError):
        publish_dataset(spark, clean_path, str(tmp_path / "published"))
    write_dataset(make_numbers_df(spark), clean_path)
    for target_path in (clean_path, str(tmp_path), f"file:{clean_path}/inner"):
        with pytest.raises(ValueError, match="overlap"):
            publish_dataset(spark, clean_path, target_path)
    assert publish_dataset(spark, clean_path, f"{clean_path}-published").count() == 6


def make_bucketed_table(spark, path, num_rows=6):
    return BucketedTable.open(
        str(path),
        ["id"],
        make_numbers_df(spark, num_rows).withColumnRenamed("part", YEAR),
        buckets=1,
    )


def test_replace_does_not_rewrite_other_partitions(spark, tmp_path):
    table = make_bucketed_table(spark, tmp_path)
    untouched_files = table.read(["2_0"]).inputFiles()
    table.replace(["0_0", "1_0"], table.read(["0_0"]).selectExpr("id + 10 AS id", YEAR))
    reopened = BucketedTable.find(spark, str(tmp_path))
    assert_same_rows(reopened.read(), [(10, 0), (13, 0), (2, 2), (5, 2)])
    assert reopened.read(["2_0"]).inputFiles() == untouched_files


def test_replace_interrupted_before_manifest_commit_leaves_table_unchanged(
    spark, tmp_path
):
    table = make_bucketed_table(spark, tmp_path)
    with stopping(files, "publish_note"), pytest.raises(Stop):
        table.replace(["0_0"], table.read().filter("id = 3"))
    reopened = make_bucketed_table(spark, tmp_path, 99)
    assert reopened.read().count() == 6
    reopened.replace(["0_0"], reopened.read().filter("id = 3"))
    assert_same_rows(reopened.read().select("id"), [(1,), (2,), (3,), (4,), (5,)])


def test_failed_initial_load_is_retried_on_open(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(Exception, match="stopped"):
        PartitionedTable.open(
            path,
            ("part",),
            make_numbers_df(spark).filter("assert_true(id < 4, 'stopped') IS NULL"),
        )
    write_dataset(spark.range(1), f"{path}/part=0")
    assert (
        PartitionedTable.open(path, ("part",), make_numbers_df(spark)).read().count()
        == 6
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_files(checkpoint_dir)
    assert materialize(make_numbers_df(spark)).count() == 6
    assert list_files(checkpoint_dir) - files_before
    assert checkpoint_dir in new_scratch_dir(spark, "anything")


def test_size_estimates_stay_bounded_across_iterative_joins(spark, capsys):
    df = spark.range(3, numPartitions=1)
    for _ in range(12):
        df = materialize(df.join(df.selectExpr("id + 0 AS id"), "id"))
    df.explain("cost")
    assert all(
        int(exponent) < 100
        for exponent in re.findall(r"E\+(\d+)", capsys.readouterr().out)
    )
    assert_same_rows(df, [(0,), (1,), (2,)])


def test_create_local_dir_rejects_cluster_master():
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        create_local_dir("yarn")
