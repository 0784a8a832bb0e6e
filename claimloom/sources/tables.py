"""Read input tables from a data directory. Each is stored as ``<name>.parquet``, either a file or a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimloom import files, schema

TABLE_SCHEMAS = {
    "source_records": schema.RAW_RECORDS,
    "staged_records": schema.CLEAN_RECORDS,
    "loaded_slice": schema.CLEAN_RECORDS,
    "record_revisions": schema.REVISIONS,
    "extract_runs": schema.RUNS,
    "api_pages": schema.PAGES,
    "candidate_slices": schema.SLICES,
}

BYTES_PER_BATCH = 32 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, merging the schemas of all files."""
    return spark.read.option("mergeSchema", True).parquet(path)


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Register each table present in ``data_dir`` as a temporary view of the same name."""
    for name in TABLE_SCHEMAS:
        if files.exists(spark, table_path(data_dir, name)):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of incoming files."""
    return stream_files(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_files(
    spark: SparkSession,
    path: str,
    file_schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet file or directory as a stream, splitting any backlog into micro-batches of bounded size."""
    # The file source treats a plain path as a directory, but a glob pattern can also match a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    pattern = f"{parent}{separator}{{{name}}}"
    return (
        spark.readStream.schema(file_schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(pattern)
    )
