"""Plans that report on the staged records."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.jobs import marts
from claimloom.operators import filters, validation
from claimloom.plans.defaults import EXPECTED_ROWS
from claimloom.reports import (
    baskets,
    dashboard,
    drugs,
    identity,
    prescribers,
    prices,
    sketches,
    suppression,
    totals,
)
from claimloom.sources.tables import read_table
from claimloom.workspace import new_scratch_dir


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_records")


def exclude_suppressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unsuppressed records, which are safe to aggregate and rank."""
    return filters.filter_unsuppressed(_read_staged(spark, data_dir))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five listing columns from all records."""
    return _read_staged(spark, data_dir).select(*totals.LISTING_COLUMNS)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged records."""
    return totals.row_count(_read_staged(spark, data_dir))


def suppressed_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of records that are suppressed."""
    return totals.suppressed_pct(_read_staged(spark, data_dir))


def total_cost_and_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total cost and total claims."""
    return totals.total_cost_and_claims(_read_staged(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, prescriber and state counts and the suppression rate."""
    return totals.dataset_overview(_read_staged(spark, data_dir))


def avg_cost_per_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total cost divided by total claims."""
    return totals.avg_cost_per_claim(_read_staged(spark, data_dir))


def brand_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate record count, claims and cost by brand, sorted by cost descending."""
    return totals.brand_breakdown(_read_staged(spark, data_dir))


def brand_claim_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's percentage of total claims."""
    return totals.brand_claim_share(_read_staged(spark, data_dir))


def cost_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total cost by state."""
    return totals.cost_by_state(_read_staged(spark, data_dir))


def claims_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total claims by specialty."""
    return totals.claims_by_type(_read_staged(spark, data_dir))


def top_states_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states by total cost."""
    return totals.top_states_by_cost(_read_staged(spark, data_dir))


def top_types_by_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five specialties by total claims."""
    return totals.top_types_by_claims(_read_staged(spark, data_dir))


def top_records_by_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten records by claim count."""
    return totals.top_records_by_claims(_read_staged(spark, data_dir))


def reconcile_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the actual and expected row counts."""
    return validation.check_row_count(_read_staged(spark, data_dir), EXPECTED_ROWS)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post-load validation checks on the staged records without loading them."""
    return validation.validation_report(_read_staged(spark, data_dir), EXPECTED_ROWS)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug's totals for every combination of the state, specialty and brand filters."""
    return dashboard.dashboard_cube(_read_staged(spark, data_dir))


def senior_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each drug's claims and cost for patients aged 65 or older."""
    return suppression.senior_share(_read_staged(spark, data_dir))


def suppression_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds on claims per drug and state, accounting for suppressed values."""
    return suppression.suppression_bounds(_read_staged(spark, data_dir))


def top_drugs_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five drugs by cost for each state and year."""
    return drugs.top_drugs_per_state(_read_staged(spark, data_dir))


def specialty_drug_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare specialties by claim volume and lift for each drug."""
    return drugs.specialty_drug_affinity(_read_staged(spark, data_dir))


def drug_spend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug's annual spending, year-over-year growth and spending rank."""
    return drugs.drug_spend_growth(_read_staged(spark, data_dir))


def spend_growth_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each drug's spending growth into prescriber count, claims per prescriber and price."""
    return drugs.spend_growth_factors(_read_staged(spark, data_dir))


def volume_growth_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each drug's year-over-year change in claims by specialty."""
    return drugs.volume_growth_by_specialty(_read_staged(spark, data_dir))


def prescriber_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the records to one row per prescriber and year."""
    return prescribers.prescriber_summary(_read_staged(spark, data_dir))


def prescriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each prescriber's state and specialty history with effective year ranges."""
    return marts.refresh_history(
        _read_staged(spark, data_dir), new_scratch_dir(spark, "history")
    )


def top_prescribers_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten prescribers by claims for each drug."""
    return prescribers.top_prescribers_per_drug(_read_staged(spark, data_dir))


def prescriber_volume_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all prescribers by claims, with the cumulative share of volume."""
    return prescribers.prescriber_volume_ranking(_read_staged(spark, data_dir))


def prescriber_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each drug's volume is among its prescribers."""
    return prescribers.prescriber_concentration(_read_staged(spark, data_dir))


def prescriber_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, retained, reactivated and churned prescribers for each drug."""
    return prescribers.prescriber_retention(_read_staged(spark, data_dir))


def brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prescribers who keep or switch their top brand of a drug."""
    return prescribers.brand_switching(_read_staged(spark, data_dir))


def prescriber_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group NPIs that likely belong to the same prescriber."""
    return identity.identity_groups(_read_staged(spark, data_dir))


def peer_cost_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each prescriber's actual cost with the cost of the same claims at peer rates."""
    return prices.peer_cost_benchmark(_read_staged(spark, data_dir))


def cost_per_claim_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact cost-per-claim percentiles for each drug and year."""
    return prices.cost_per_claim_percentiles(_read_staged(spark, data_dir))


def cost_per_claim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose cost per claim is an outlier for their product and year."""
    return prices.cost_per_claim_outliers(_read_staged(spark, data_dir))


def trimmed_cost_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a trimmed cost per claim for each product and year that is robust to outliers."""
    return prices.trimmed_cost_baseline(_read_staged(spark, data_dir))


def unbranded_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's branded spending with the cost of the same fills at unbranded prices."""
    return prices.unbranded_savings(_read_staged(spark, data_dir))


def co_prescribed_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of drugs co-occurs for the same prescriber and year."""
    return baskets.co_prescribed_drugs(_read_staged(spark, data_dir))


def frequent_drug_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of three or four co-prescribed drugs."""
    return baskets.frequent_drug_sets(_read_staged(spark, data_dir))


def approx_prescriber_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each drug's distinct prescriber count, by year and overall, from stored sketches."""
    stored_sketches = marts.refresh_prescriber_sketches(
        _read_staged(spark, data_dir), new_scratch_dir(spark, "sketches")
    )
    return sketches.estimate_prescriber_reach(stored_sketches)


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of claims and cost per record for each drug."""
    return sketches.volume_quantiles(_read_staged(spark, data_dir))
