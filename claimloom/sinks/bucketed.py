"""Parquet tables partitioned by year and hash bucket, with atomic partition replacement."""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, pmod, xxhash64
from pyspark.sql.types import StructType

from claimloom import files
from claimloom.operators.salting import repartition_salted
from claimloom.schema import YEAR
from claimloom.sinks.parquet import new_version_path, write_dataset

_MANIFEST = "_manifest.json"
_ROWS_PER_BUCKET = 2_000_000
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 4096


@dataclass
class BucketedTable:
    """A versioned Parquet table with one partition (``part``) per year and hash bucket of ``keys``.

    An update writes its partitions once to a new version directory, then commits a manifest mapping every
    partition to its directory. The latest manifest defines the table, so readers never see partial or
    uncommitted updates.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    buckets: int
    versions: dict[str, str]

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "BucketedTable | None":
        """Load the table at ``path`` from its latest manifest, or return None if it does not exist."""
        manifest_paths = files.glob_paths(spark, f"{path}/v*/{_MANIFEST}")
        if not manifest_paths:
            return None
        manifest = json.loads(files.read_text_file(spark, max(manifest_paths)))
        return cls(spark, path, StructType.fromJson(manifest.pop("schema")), **manifest)

    @classmethod
    def open(
        cls,
        path: str,
        keys: Sequence[str],
        initial_df: DataFrame,
        buckets: int | None = None,
    ) -> "BucketedTable":
        """Open the table at ``path``, creating it from ``initial_df`` if it does not exist.

        For a new table, ``buckets`` defaults to a value derived from the row count of ``initial_df``.
        """
        if table := cls.find(initial_df.sparkSession, path):
            return table
        buckets = buckets or min(
            max(initial_df.count() // _ROWS_PER_BUCKET, _FEWEST_BUCKETS), _MOST_BUCKETS
        )
        table = cls(initial_df.sparkSession, path, initial_df.schema, keys, buckets, {})
        table.replace([], initial_df)
        return table

    @property
    def part(self) -> Column:
        """The expression for a row's partition value, ``<year>_<bucket>``."""
        return concat_ws("_", YEAR, pmod(xxhash64(*self.keys), self.buckets))

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``rows``. There are at most ``buckets`` values per year."""
        return [
            partition for (partition,) in rows.select(self.part).distinct().collect()
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current table snapshot, optionally limited to ``partitions``."""
        selected_partitions = (
            self.versions.keys()
            if partitions is None
            else self.versions.keys() & partitions
        )
        paths = [
            f"{self.path}/{self.versions[partition]}/part={partition}"
            for partition in sorted(selected_partitions)
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, partitions: Collection[str], rows: DataFrame) -> None:
        """Atomically overwrite ``partitions`` with ``rows``, which may be derived from this table."""
        version_path = new_version_path(self.spark, self.path)
        write_dataset(
            repartition_salted(
                rows.select(*self.schema.names, self.part.alias("part")), ["part"]
            ),
            version_path,
            ["part"],
        )
        written_partitions = [
            path.rpartition("=")[2]
            for path in files.glob_paths(self.spark, f"{version_path}/part=*")
        ]
        versions = {
            partition: self.versions[partition]
            for partition in self.versions.keys() - partitions
        }
        versions |= dict.fromkeys(written_partitions, version_path.rpartition("/")[2])
        manifest = {
            "schema": self.schema.jsonValue(),
            "keys": self.keys,
            "buckets": self.buckets,
            "versions": versions,
        }
        files.publish_note(
            self.spark, f"{version_path}/{_MANIFEST}", json.dumps(manifest)
        )
        self.versions = versions
