"""Profile and clean a stored source with an arbitrary schema, and report how each column was processed."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr, inline, lit, struct

from claimloom import files
from claimloom.operators.cleaning import clean
from claimloom.operators.profiling import RawProfile, null_count_sql, profile_raw
from claimloom.schema import MEASURES, NAME_FIELDS, RECORD_FIELDS, SUPPRESSED, YEAR
from claimloom.sinks.parquet import write_and_read
from claimloom.sources.tables import read_merged_schema
from claimloom.workspace import run_concurrently

log = logging.getLogger(__name__)

_COLUMN_ACTIONS = (
    dict.fromkeys([*RECORD_FIELDS, YEAR], "kept")
    | dict.fromkeys(MEASURES, "parsed")
    | dict.fromkeys(NAME_FIELDS, "standardised")
    | {SUPPRESSED: "derived"}
)


@dataclass(frozen=True)
class IntakeResult:
    """The source ``profile``, the ``clean`` data read back from storage, and a per-column report in ``columns``."""

    profile: RawProfile
    clean: DataFrame
    columns: DataFrame


def ingest_source(
    spark: SparkSession, source_path: str, clean_path: str
) -> IntakeResult:
    """Write the cleaned source to ``clean_path``. Missing columns are skipped and unknown columns pass through."""
    files.require_disjoint_paths(spark, source_path, clean_path)
    source_df = read_merged_schema(spark, source_path).drop(SUPPRESSED)
    profile, written_df = run_concurrently(
        spark,
        lambda: profile_raw(source_df),
        lambda: write_and_read(clean(source_df), clean_path),
    )
    log.info("%s: %s", source_path, profile)

    raw_null_counts = dict.fromkeys(profile.types, 0) | profile.null_counts
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(_COLUMN_ACTIONS.get(name.lower(), "unlisted")).alias("treatment"),
            lit(profile.types.get(name)).cast("string").alias("raw_type"),
            lit(clean_type).alias("clean_type"),
            lit(profile.rows).cast("bigint").alias("raw_rows"),
            lit(raw_null_counts.get(name)).cast("bigint").alias("raw_nulls"),
            count("*").alias("clean_rows"),
            expr(null_count_sql(name)).alias("clean_nulls"),
        )
        for position, (name, clean_type) in enumerate(written_df.dtypes, start=1)
    ]
    return IntakeResult(
        profile,
        written_df,
        written_df.agg(array(*column_stats).alias("accounts")).select(
            inline("accounts")
        ),
    )
