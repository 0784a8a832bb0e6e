"""Predict which prescribers will start prescribing a drug next year.

The logistic regression features are the drug's prevalence in the prescriber's specialty, its prevalence among
prescribers of the same other drugs, practice size, and whether the prescriber has used the drug before. To avoid
leakage, a separate model is trained for each base year using no data after that year.
"""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit

from claimloom.functions.aggregates import named_exprs
from claimloom.models.linear import fit_linear
from claimloom.operators.filters import filter_non_empty
from claimloom.operators.lookup import lookup_join, make_lookup
from claimloom.schema import DRUG, NPI, SPECIALTY, YEAR
from claimloom.workspace import materialize, materialize_with_metrics, run_concurrently

_PRIOR_PRESCRIBERS = 10
_FEATURES = {
    "in_specialty": "max(if(kind = 'specialty', log_odds, NULL))",
    "among_colleagues": "avg(if(kind = 'specialty', NULL, log_odds))",
    "log_drugs": "log1p(count_if(kind = 'drug'))",
    "log_claims": "log1p(max(claims))",
    "has_prescribed": "double(max(prescribed_before))",
}


def predict_adoption(records: DataFrame, drug: str) -> DataFrame:
    """Predict next-year adoption ``probability`` for prescribers without the drug, for each of the last two years.

    ``adopted`` is the observed outcome; it is null for the latest year.
    """
    candidates, years = materialize_with_metrics(
        _build_candidate_features(
            materialize(_build_memberships(filter_non_empty(records, NPI), drug))
        ),
        first_adopter=f"min(if(adopted AND NOT prescribes, {YEAR}, NULL))",
        first_abstainer=f"min(if(adopted OR prescribes, NULL, {YEAR}))",
        latest=f"coalesce(max({YEAR}), 0)",
    )
    first_label_years = (years["first_adopter"], years["first_abstainer"])
    both_labels_year = None if None in first_label_years else max(first_label_years)
    score_year = partial(
        _score_candidates, candidates.filter("NOT prescribes"), both_labels_year
    )
    backtest, forecast = run_concurrently(
        records.sparkSession,
        partial(score_year, years["latest"] - 1),
        partial(score_year, years["latest"]),
    )
    return backtest.union(forecast.withColumn("adopted", lit(None).cast("boolean")))


def _build_profiles(records: DataFrame, drug: str) -> DataFrame:
    """Aggregate records to one row per prescriber and year."""
    by_year = Window.partitionBy(NPI).orderBy(YEAR)
    prescribes = F.max("prescribes")
    return (
        records.groupBy(NPI, YEAR)
        .agg(
            bool_or(col(DRUG).eqNullSafe(drug)).alias("prescribes"),
            *named_exprs(
                specialty=f"upper(trim(mode({SPECIALTY}, true)))",
                claims="sum(double(greatest(tot_clms, 0)))",
            ),
        )
        .withColumns(
            {
                "prescribed_before": prescribes.over(
                    by_year.rangeBetween(Window.unboundedPreceding, -1)
                ),
                "adopted": prescribes.over(by_year.rangeBetween(1, 1)),
            }
        )
        .fillna(False, ["prescribed_before", "adopted"])
    )


def _build_memberships(records: DataFrame, drug: str) -> DataFrame:
    """Return one row per profile and cohort (``circle``): all prescribers, its specialty, and each other drug used."""
    profiles = make_lookup(_build_profiles(records, drug), [NPI, YEAR])
    base_cohorts = profiles.rows.selectExpr(
        "*", "stack(2, 'all', '', 'specialty', specialty) AS (kind, circle)"
    )
    drug_cohorts = records.filter(col(DRUG) != drug).selectExpr(
        NPI, YEAR, "'drug' AS kind", f"{DRUG} AS circle"
    )
    return base_cohorts.unionByName(
        lookup_join(drug_cohorts.distinct(), profiles)
    ).drop("specialty")


def _build_candidate_features(memberships: DataFrame) -> DataFrame:
    """Compute the model features for each prescriber and year."""
    cohort_keys = [YEAR, "kind", "circle"]
    overall_rate = F.max(
        expr("if(kind = 'all', (users + 1) / (members + 2), NULL)")
    ).over(Window.partitionBy(YEAR))
    prevalence = (
        memberships.groupBy(*cohort_keys)
        .agg(*named_exprs(users="count_if(prescribes)", members="count(*)"))
        .withColumn("overall", overall_rate)
        .selectExpr(
            *cohort_keys,
            f"(users + {_PRIOR_PRESCRIBERS} * overall) / (members + {_PRIOR_PRESCRIBERS}) AS share",
        )
        .selectExpr(*cohort_keys, "ln(share / (1 - share)) AS log_odds")
    )
    return (
        lookup_join(memberships, make_lookup(prevalence, cohort_keys))
        .groupBy(NPI, YEAR, "prescribes", "adopted")
        .agg(*named_exprs(**_FEATURES))
    )


def _score_candidates(
    candidates: DataFrame, both_labels_year: int | None, base_year: int
) -> DataFrame:
    if both_labels_year is None or both_labels_year >= base_year:
        # Training needs examples of both classes, so fall back to the drug's prevalence in the specialty.
        log_odds = "in_specialty"
    else:
        training_data = candidates.filter(f"{YEAR} < {base_year}")
        log_odds = fit_linear(
            LogisticRegression(regParam=0.005, tol=1e-5),
            training_data,
            list(_FEATURES),
            "adopted",
        )
    return candidates.filter(f"{YEAR} = {base_year}").selectExpr(
        NPI,
        f"{YEAR} AS base_year",
        "adopted",
        f"1 / (1 + exp(-{log_odds})) AS probability",
    )
