"""Parquet tables with exactly-once micro-batch writes.

Each micro-batch writes to its own directory, which becomes visible only once committed. A batch replayed after a
restart overwrites the same directory, so no rows are lost or duplicated and readers never see a partial batch.

``schema`` is required only to read a table before its first batch is written.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from claimloom import files
from claimloom.operators.lookup import Lookup, lookup_join
from claimloom.sinks.parquet import SUCCESS_MARKER, write_dataset

DELETED = "_deleted"
_BATCH = "_batch"
_METADATA_FIELDS = [
    StructField(DELETED, BooleanType()),
    StructField(_BATCH, LongType()),
]


@dataclass
class AppendTable:
    """An append-only table.

    Once ``compact_every`` batches can no longer be replayed, they are compacted into one bundle that readers use
    instead. Each row is compacted at most once. The writer deletes the superseded directories it created, and
    :meth:`superseded` lists those from earlier runs. The writer lists directories once, then tracks them in memory.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    compact_every: int = 50

    def __post_init__(self) -> None:
        self._loose: dict[int, str] = {}
        self._own = files.ManagedDirectories(self.spark)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of one micro-batch."""
        self._loose = self._loose or self._batches_after(self._bundles())
        committed_ids = [batch for batch in self._loose if batch < batch_id]
        if len(committed_ids) >= self.compact_every:
            compacted = _read_folders(
                self.spark, [self._loose[batch] for batch in committed_ids], self.schema
            )
            write_dataset(compacted, f"{self.path}/bundles/batch={max(committed_ids)}")
            for batch in committed_ids:
                self._own.discard(self._loose.pop(batch))
        batch_dir = f"{self.path}/batch={batch_id}"
        self._own.claim(batch_dir)
        write_dataset(df, batch_dir)
        self._loose[batch_id] = batch_dir

    def read(self) -> DataFrame:
        """Read all committed batches."""
        bundles = self._bundles()
        return _read_folders(
            self.spark,
            [*bundles.values(), *self._batches_after(bundles).values()],
            self.schema,
        )

    def superseded(self) -> list[str]:
        """List the directories of batches that have already been compacted."""
        last_compacted_id = max(self._bundles(), default=-inf)
        return [
            path
            for batch, path in _list_committed_batches(self.spark, self.path).items()
            if batch <= last_compacted_id
        ]

    def _bundles(self) -> dict[int, str]:
        return _list_committed_batches(self.spark, f"{self.path}/bundles")

    def _batches_after(self, bundles: dict[int, str]) -> dict[int, str]:
        last_compacted_id = max(bundles, default=-inf)
        return {
            batch: path
            for batch, path in _list_committed_batches(self.spark, self.path).items()
            if batch > last_compacted_id
        }


@dataclass
class UpsertTable:
    """A merge-on-read table with one row per key, where write cost scales with the number of changed rows.

    Each batch writes only its changes, and readers select the latest per key. Every ``compact_every`` batches, changes
    are compacted into a snapshot, which supersedes older directories once its batch can no longer be replayed.
    The writer deletes the superseded directories it created, and :meth:`superseded` lists those from earlier runs.
    The writer lists directories once, then tracks them in memory.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType | None = None
    compact_every: int = 50

    def __post_init__(self) -> None:
        self._tracked: dict[str, dict[int, str]] = {}
        self._own = files.ManagedDirectories(self.spark)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert ``changes`` by key, deleting keys whose optional ``_deleted`` column is true."""
        self._tracked = self._batches()
        removed_paths = {
            path
            for path in self._superseded_before(batch_id)
            if self._own.discard(path)
        }
        for kind, batches in self._tracked.items():
            self._tracked[kind] = {
                batch: path
                for batch, path in batches.items()
                if path not in removed_paths
            }
        self._write(changes, "changes", batch_id)
        if len(self._folders(before=batch_id + 1)) > self.compact_every:
            self._write(self.read(before=batch_id + 1), "snapshots", batch_id)

    def read(self, before: int | None = None, only: Lookup | None = None) -> DataFrame:
        """Read the current table, or its state ``before`` the latest micro-batch. ``only`` restricts the keys read."""
        paths = self._folders(before)
        df = _read_folders(
            self.spark,
            paths,
            self.schema and StructType(self.schema.fields + _METADATA_FIELDS),
        )
        if only is not None:
            df = lookup_join(df, only, "semi")
        if len(paths) > 1:
            version_rank = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc(_BATCH))
            )
            df = df.withColumn("_age", version_rank).filter("_age = 1")
        return df.filter(f"NOT {DELETED}").drop(DELETED, _BATCH, "_age")

    def is_new(self) -> bool:
        """Return True if no batch has been written yet."""
        return not self._folders(before=None)

    def superseded(self) -> list[str]:
        """List the directories no longer needed for reads or replays."""
        return self._superseded_before(max(self._batches()["changes"], default=0))

    def _superseded_before(self, batch_id: int) -> list[str]:
        earlier_paths = {
            path
            for batches in self._batches().values()
            for batch, path in batches.items()
            if batch < batch_id
        }
        return sorted(earlier_paths.difference(self._folders(before=batch_id)))

    def _batches(self) -> dict[str, dict[int, str]]:
        kinds = ("snapshots", "changes")
        return self._tracked or {
            kind: _list_committed_batches(self.spark, f"{self.path}/{kind}")
            for kind in kinds
        }

    def _folders(self, before: int | None) -> list[str]:
        snapshots, changes = (
            {
                batch: path
                for batch, path in batches.items()
                if before is None or batch < before
            }
            for batches in self._batches().values()
        )
        if not snapshots:
            return list(changes.values())
        latest_snapshot_id = max(snapshots)
        return [
            snapshots[latest_snapshot_id],
            *(path for batch, path in changes.items() if batch > latest_snapshot_id),
        ]

    def _write(self, df: DataFrame, kind: str, batch_id: int) -> None:
        batch_dir = f"{self.path}/{kind}/batch={batch_id}"
        self._own.claim(batch_dir)
        with_delete_flag = (
            df if DELETED in df.columns else df.selectExpr("*", f"false AS {DELETED}")
        )
        write_dataset(
            with_delete_flag.selectExpr("*", f"{batch_id}L AS {_BATCH}"), batch_dir
        )
        self._tracked[kind][batch_id] = batch_dir


def _list_committed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    markers = files.glob_paths(spark, f"{root}/batch=*/{SUCCESS_MARKER}")
    batch_ids = sorted(
        int(re.findall(r"batch=(-?\d+)", marker)[-1]) for marker in markers
    )
    return {batch: f"{root}/batch={batch}" for batch in batch_ids}


def _read_folders(
    spark: SparkSession, paths: list[str], schema: StructType | None
) -> DataFrame:
    return (spark.read.schema(schema) if schema else spark.read).parquet(*paths)
