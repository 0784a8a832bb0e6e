"""Plans that audit extracts and loads against their sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimloom.jobs.repair import repair_table
from claimloom.operators import page_audits, reconcile, revisions, rules
from claimloom.plans.defaults import TRACKED_DRUG
from claimloom.schema import DRUG
from claimloom.sources.tables import read_table, read_tables
from claimloom.workspace import new_scratch_dir


def _read_extract_and_loaded(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    staged, loaded = read_tables(spark, data_dir, "staged_records", "loaded_slice")
    return staged.filter(col(DRUG) == TRACKED_DRUG), loaded


def profile_page_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys that the API returns in each release."""
    return page_audits.page_key_profile(
        *read_tables(spark, data_dir, "extract_runs", "api_pages")
    )


def page_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records duplicated by overlapping pages in each extract."""
    return page_audits.page_overlap(read_table(spark, data_dir, "api_pages"))


def extract_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that extracts missed and the stale records they fetched."""
    tables = read_tables(spark, data_dir, "extract_runs", "api_pages", "source_records")
    return page_audits.extract_completeness(*tables)


def grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the record keys that still have multiple rows after deduplication."""
    return rules.grain_violations(read_table(spark, data_dir, "source_records"))


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys that a restated year would add, remove and change for each drug."""
    return reconcile.release_diff(
        *read_tables(spark, data_dir, "staged_records", "source_records")
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and sums between the extract and the loaded table, overall and by state."""
    return reconcile.reconcile_totals(*_read_extract_and_loaded(spark, data_dir))


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the load dropped, duplicated, modified or added."""
    return reconcile.reconcile_rows(*_read_extract_and_loaded(spark, data_dir))


def repair_loaded_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the loaded table by reloading only the years and states that differ."""
    return repair_table(
        *_read_extract_and_loaded(spark, data_dir), new_scratch_dir(spark, "warehouse")
    )


def suppression_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the source's suppression flags are consistent with its null values."""
    return rules.flag_agreement(read_table(spark, data_dir, "source_records"))


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the revision merge and report its impact on each drug's keys, claims and cost."""
    return revisions.revision_impact(
        *read_tables(spark, data_dir, "staged_records", "record_revisions")
    )


def revision_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval during which each revision was its record's current version."""
    return revisions.revision_timeline(read_table(spark, data_dir, "record_revisions"))
