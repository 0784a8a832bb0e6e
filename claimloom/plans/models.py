"""Plans that fit models to the staged records."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.models import (
    adoption,
    anomalies,
    cost,
    forecast,
    imputation,
    price_effects,
    segments,
    similarity,
    specialty,
)
from claimloom.plans.defaults import TRACKED_DRUG
from claimloom.sources.tables import read_table


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_records")


def adjusted_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each prescriber's effect on cost per claim, adjusted for product mix."""
    return price_effects.adjusted_price_effects(_read_staged(spark, data_dir))


def similar_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each prescriber's nearest neighbours based on the drugs they prescribe."""
    return similarity.find_similar_prescribers(_read_staged(spark, data_dir))


def cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the expected cost of each record."""
    return cost.predict_costs(_read_staged(spark, data_dir))


def claims_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's claims per prescriber and drug, with a backtest on the latest year."""
    return forecast.forecast_claims(_read_staged(spark, data_dir))


def drug_adoption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which prescribers will start prescribing the tracked drug next year."""
    return adoption.predict_adoption(_read_staged(spark, data_dir), TRACKED_DRUG)


def specialty_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each prescriber's specialty from the drugs they prescribe."""
    return specialty.classify_specialties(_read_staged(spark, data_dir))


def prescriber_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster prescribers into eight segments by volume, prescribing breadth and cost per claim."""
    return segments.segment_prescribers(_read_staged(spark, data_dir))


def suppressed_totals_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each drug's totals, imputing suppressed values."""
    return imputation.estimate_totals(_read_staged(spark, data_dir))


def prescriber_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank prescribers for review by anomaly score relative to their peers."""
    return anomalies.score_prescribers(_read_staged(spark, data_dir))
