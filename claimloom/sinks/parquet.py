"""Full-overwrite writes and versioned publishing for Parquet datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimloom import files
from claimloom.errors import MissingInputError
from claimloom.functions.text import quoted

SUCCESS_MARKER = "_SUCCESS"

_VERSION_GLOB = "v" + "[0-9]" * 8
_FULL_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def write_dataset(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the dataset at ``path``."""
    rows.write.mode("overwrite").options(**_FULL_OVERWRITE_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)


def write_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the dataset at ``path`` and read it back."""
    write_dataset(rows, path, partition_by)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return (
        stored_df.selectExpr(*map(quoted, rows.columns)) if partition_by else stored_df
    )


def new_version_path(spark: SparkSession, storage_path: str) -> str:
    """Return an unused version path under ``storage_path`` that sorts after all existing versions."""
    existing_paths = files.glob_paths(spark, f"{storage_path}/{_VERSION_GLOB}")
    return f"{storage_path}/v{int(max(existing_paths, default='0')[-8:]) + 1:08d}"


def get_current_version_path(spark: SparkSession, storage_path: str) -> str:
    """Return the path of the latest successfully published version."""
    marker_paths = files.glob_paths(
        spark, f"{storage_path}/{_VERSION_GLOB}/{SUCCESS_MARKER}"
    )
    if not marker_paths:
        raise MissingInputError(f"nothing has been published at {storage_path}")
    return max(marker_paths).rpartition("/")[0]


def publish(rows: DataFrame, storage_path: str) -> str:
    """Write ``rows`` as a new version and return its path.

    Earlier versions are retained because tables may still be reading them.
    """
    version_path = new_version_path(rows.sparkSession, storage_path)
    write_dataset(rows, version_path)
    return version_path


def publish_dataset(
    spark: SparkSession, clean_path: str, storage_path: str
) -> DataFrame:
    """Copy a clean dataset with any schema to a new version in shared storage and return the copy."""
    if not files.exists(spark, clean_path):
        raise MissingInputError(
            f"there is no clean data set at {clean_path}; extract and clean it first"
        )
    files.require_disjoint_paths(spark, clean_path, storage_path)
    clean_df = spark.read.parquet(clean_path)
    return spark.read.schema(clean_df.schema).parquet(publish(clean_df, storage_path))
