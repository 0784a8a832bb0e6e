"""Plans that count, profile, sample and clean the raw source records."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators import cleaning, profiling, sampling, slices
from claimloom.plans.defaults import CANDIDATE_SLICES, TRACKED_SLICE
from claimloom.reports import totals
from claimloom.schema import STATE, YEAR
from claimloom.sources.tables import read_merged_schema, read_table, table_path


def _read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_records")


def _read_source_merged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_merged_schema(spark, table_path(data_dir, "source_records"))


def source_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the unfiltered source."""
    return _read_source(spark, data_dir).selectExpr("count(*) AS total_rows")


def source_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten unfiltered rows to preview the columns and their values."""
    return _read_source_merged_schema(spark, data_dir).limit(10)


def slice_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records for the tracked drug."""
    return slices.filter_slice(_read_source(spark, data_dir), TRACKED_SLICE)


def require_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records for the tracked drug, raising an error if there are none."""
    return slices.require_non_empty(slice_filter(spark, data_dir), TRACKED_SLICE)


def slice_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the tracked drug's slice."""
    return slices.compare_slices(_read_source(spark, data_dir), [TRACKED_SLICE])


def compare_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row counts of the candidate slices."""
    return slices.compare_slices(_read_source(spark, data_dir), CANDIDATE_SLICES)


def slice_size_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in every drug, specialty and state slice, and those missed due to spelling variants."""
    return slices.slice_size_catalog(_read_source(spark, data_dir))


def approx_heavy_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: values of any dimension column that appear in at least 1% of source rows."""
    return slices.heavy_slices(_read_source(spark, data_dir))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted 5% stratified sample that covers every year and state."""
    return sampling.stratified_sample(
        _read_source(spark, data_dir), [YEAR, STATE], one_in=20
    )


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source's shape, column names and data types."""
    return profiling.profile_schema(_read_source_merged_schema(spark, data_dir))


def suppression_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source's suppression flag columns."""
    return profile_schema(spark, data_dir).filter("is_suppression_flag")


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count of each raw column that contains nulls."""
    return profiling.profile_nulls(_read_source(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the empty count, distinct count and maximum length of each raw column."""
    return profiling.profile_columns(_read_source(spark, data_dir))


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare suppressed values with malformed values that are cast to null, per year and measure."""
    return profiling.coercion_loss(_read_source(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by deduplication per year, and how many are duplicates only after cleaning."""
    return profiling.duplicate_count(_read_source(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the source's measure columns to numeric types."""
    return cleaning.coerce_measures(_read_source(spark, data_dir))


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase the source's name columns."""
    return cleaning.standardize_names(_read_source(spark, data_dir))


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate rows from the raw source."""
    return _read_source(spark, data_dir).distinct()


def flag_suppressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the source's measure columns to numeric types and flag suppressed claim counts."""
    return cleaning.flag_suppressed(coerce_numeric(spark, data_dir))


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, standardise and deduplicate the full source, and flag suppressed records."""
    return cleaning.clean(_read_source(spark, data_dir))


def tracked_drug_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states by spending on the tracked drug, computed from the raw source."""
    return totals.top_states_by_cost(cleaning.clean(slice_filter(spark, data_dir)))
