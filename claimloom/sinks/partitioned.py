"""Partitioned Parquet tables updated by dynamic partition overwrite, leaving other partitions untouched."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimloom import files
from claimloom.operators.salting import repartition_salted
from claimloom.sinks.parquet import write_dataset

Partition = tuple[int | str, ...]


@dataclass(frozen=True)
class PartitionedTable:
    """A table stored as a plain Parquet directory. Partition values must be integers or path-safe strings.

    Set ``clustered`` for tables with many partitions. Rows are then shuffled by the partition columns before
    writing, which prevents each task from creating a small file in every partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]
    clustered: bool = False

    @classmethod
    def open(
        cls,
        path: str,
        partition_by: tuple[str, ...],
        initial_df: DataFrame,
        clustered: bool = False,
    ) -> "PartitionedTable":
        """Open the table at ``path``, loading ``initial_df`` if the table is new or its initial load was interrupted."""
        spark = initial_df.sparkSession
        marker_path = f"{path.rstrip('/')}.unfinished"
        table = cls(spark, path.rstrip("/"), initial_df.schema, partition_by, clustered)
        if files.read_text_file(spark, marker_path) or not files.glob_paths(
            spark, f"{table.path}/*"
        ):
            files.write_text_file(spark, marker_path, "filling")
            write_dataset(table._arranged(initial_df), path, partition_by)
            files.write_text_file(spark, marker_path, "")
        return table

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .selectExpr(*self.schema.names)
        )

    def replace(self, rows: DataFrame, emptied: Iterable[Partition] = ()) -> None:
        """Overwrite the partitions present in ``rows`` and truncate those listed in ``emptied``.

        An interrupted write is recovered by retrying the call, so ``rows`` must not be derived from this table.
        """
        writer = (
            self._arranged(rows)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(*self.partition_by).parquet(self.path)
        for partition in emptied:
            path_segments = (
                f"{name}={value}" for name, value in zip(self.partition_by, partition)
            )
            write_dataset(
                rows.drop(*self.partition_by).limit(0),
                "/".join([self.path, *path_segments]),
            )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return repartition_salted(rows, self.partition_by) if self.clustered else rows
