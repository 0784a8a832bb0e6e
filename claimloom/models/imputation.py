"""Impute privacy-suppressed values and estimate totals that include them.

A suppressed value is estimated from a reported value in the same record and the drug's typical ratio between the
two. The estimate is then clamped to the bounds implied by the suppression rules: a blank count is between 1 and
10, and a subtotal cannot exceed its total.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimloom.functions.aggregates import named_exprs
from claimloom.operators.lookup import lookup_join, make_lookup
from claimloom.schema import (
    CLAIMS,
    COST,
    DRUG,
    FILLS,
    MAX_SUPPRESSED_COUNT,
    PATIENTS,
    SENIOR_CLAIMS,
    SENIOR_COST,
    SENIOR_FLAG,
    SENIOR_PATIENT_FLAG,
    SENIOR_PATIENTS,
    MIN_SUPPRESSED_COUNT,
)

# A low-volume record reports its patient count only if it has unusually many patients per claim. To avoid this
# selection bias, ratios of frequently suppressed counts come from high-volume records, where suppression is rare.
_LARGE_RECORD = f"{CLAIMS} >= {10 * MAX_SUPPRESSED_COUNT}"
_PRIOR_RECORDS = 5

# Ratio name -> (numerator, denominator, filter for the records used to estimate it).
_RATIOS = {
    "claims_per_fill": (CLAIMS, FILLS, "true"),
    "claims_per_cost": (CLAIMS, COST, "true"),
    "patients_per_claim": (PATIENTS, CLAIMS, _LARGE_RECORD),
    "senior_part": (SENIOR_CLAIMS, CLAIMS, _LARGE_RECORD),
}


@dataclass(frozen=True)
class _ImputationRule:
    """SQL expressions for a suppressed value's estimate and bounds. They may reference measures imputed earlier."""

    guess: str
    low: str = str(MIN_SUPPRESSED_COUNT)
    high: str = str(MAX_SUPPRESSED_COUNT)


def _estimate_small_count(estimate: str, margin: str) -> str:
    """Return SQL for the midpoint of ``estimate`` +/- ``margin`` after clamping both ends to the suppression range.

    Clamping only the estimate would put every record expected to exceed the limit exactly at the limit.
    """
    low, high = (
        f"greatest({MIN_SUPPRESSED_COUNT}, least({MAX_SUPPRESSED_COUNT}, {estimate} {sign} {margin}))"
        for sign in "-+"
    )
    return f"nvl2({estimate}, ({low} + {high}) / 2, NULL)"


def _senior_count_rule(
    total_col: str, flag_col: str, share_expr: str
) -> _ImputationRule:
    # '*' marks primary suppression: the count itself is small. '#' marks complementary suppression: the count would
    # reveal a small count of younger patients. The latter informs the estimate but is not relied on for the bounds.
    estimate = f"{total_col}_estimate * {share_expr}"
    margin = f"{total_col}_estimate * senior_spread"
    primary_estimate = _estimate_small_count(estimate, margin)
    complementary_estimate = f"{total_col}_estimate - {_estimate_small_count(f'{total_col}_estimate - {estimate}', margin)}"
    return _ImputationRule(
        guess=f"CASE {flag_col} WHEN '*' THEN {primary_estimate} WHEN '#' THEN {complementary_estimate} ELSE {estimate} END",
        low=f"if({flag_col} = '*', {MIN_SUPPRESSED_COUNT}, 0)",
        high=f"least({total_col}_high, if({flag_col} = '*', {MAX_SUPPRESSED_COUNT}, NULL))",
    )


_SENIOR_SHARE = f"try_divide({SENIOR_CLAIMS}_estimate, {CLAIMS}_estimate)"
_IMPUTATION_RULES = {
    CLAIMS: _ImputationRule(
        f"coalesce(if({FILLS} > 0, {FILLS} * claims_per_fill, NULL), {COST} * claims_per_cost)"
    ),
    PATIENTS: _ImputationRule(
        f"{CLAIMS}_estimate * patients_per_claim",
        high=f"least({MAX_SUPPRESSED_COUNT}, {CLAIMS}_high)",
    ),
    SENIOR_CLAIMS: _senior_count_rule(CLAIMS, SENIOR_FLAG, "senior_part"),
    SENIOR_PATIENTS: _senior_count_rule(PATIENTS, SENIOR_PATIENT_FLAG, _SENIOR_SHARE),
    SENIOR_COST: _ImputationRule(
        f"nvl2({COST}, {COST} * {_SENIOR_SHARE}, try_divide({SENIOR_CLAIMS}_estimate, claims_per_cost))",
        low=f"least({COST}, 0)",
        high=f"CASE WHEN {COST} IS NOT NULL THEN greatest({COST}, 0) WHEN {SENIOR_CLAIMS}_high = 0 THEN 0 END",
    ),
}


def impute_suppressed(records: DataFrame) -> DataFrame:
    """Add ``<measure>_estimate``, ``_low`` and ``_high`` for claims, patients and the age 65+ measures.

    All three equal the measure where it is reported. ``_high`` is null when there is no upper bound, such as for the
    age 65+ cost in a record with no reported cost.
    """
    df = _with_drug_ratios(records)
    for measure, rule in _IMPUTATION_RULES.items():
        low_col = f"{measure}_low"
        high_col = f"{measure}_high"
        upper_bound = f"if({rule.high} < {rule.low}, {rule.low}, {rule.high})"
        estimate = f"coalesce({rule.guess}, ({low_col} + {high_col}) / 2)"
        df = df.selectExpr(
            "*",
            f"double(coalesce({measure}, {rule.low})) AS {low_col}",
            f"double(coalesce({measure}, {upper_bound})) AS {high_col}",
        ).selectExpr(
            "*",
            f"greatest({low_col}, least({high_col}, {estimate})) AS {measure}_estimate",
        )
    return df.drop("senior_spread", *_RATIOS)


def estimate_totals(records: DataFrame) -> DataFrame:
    """Return the reported total, the total after imputation and its bounds for each drug and measure.

    The upper bound is null if any record's upper bound is null.
    """
    measure_structs = ", ".join(
        f"""struct('{measure}' AS measure,
            count(*) AS num_records,
            count_if({measure} IS NULL) AS hidden_records,
            double(coalesce(sum({measure}), 0)) AS visible_total,
            round(sum({measure}_estimate), 2) AS estimated_total,
            round(sum({measure}_low), 2) AS lower_bound,
            if(count({measure}_high) = count(*), round(sum({measure}_high), 2), NULL) AS upper_bound)"""
        for measure in _IMPUTATION_RULES
    )
    input_df = records.select(
        DRUG, FILLS, COST, SENIOR_FLAG, SENIOR_PATIENT_FLAG, *_IMPUTATION_RULES
    )
    return (
        impute_suppressed(input_df)
        .groupBy(DRUG)
        .agg(*named_exprs(totals=f"array({measure_structs})"))
        .selectExpr(DRUG, "inline(totals)")
    )


def _with_drug_ratios(records: DataFrame) -> DataFrame:
    """Add per-drug ratios, shrunk towards the global ratios for drugs with few usable records."""
    senior_share = f"if({SENIOR_CLAIMS} BETWEEN 0 AND {CLAIMS} AND {_LARGE_RECORD}, {SENIOR_CLAIMS} / {CLAIMS}, NULL)"
    drug_aggs = {"senior_variance": f"var_samp({senior_share})"}
    # Half-width of a uniform distribution with the mean within-drug variance of the senior share.
    global_aggs = {"senior_spread": "coalesce(sqrt(3 * avg(senior_variance)), 0)"}
    for name, (numerator, denominator, condition) in _RATIOS.items():
        filter_clause = (
            f"FILTER (WHERE {numerator} >= 0 AND {denominator} > 0 AND {condition})"
        )
        drug_aggs[f"{name}_records"] = f"count(*) {filter_clause}"
        drug_aggs[f"{name}_part"] = f"sum(double({numerator})) {filter_clause}"
        drug_aggs[f"{name}_whole"] = f"sum(double({denominator})) {filter_clause}"
        global_aggs[name] = f"sum({name}_part) / sum({name}_whole)"
    drug_lookup = make_lookup(
        records.groupBy(DRUG).agg(*named_exprs(**drug_aggs)), [DRUG], **global_aggs
    )

    ratio_exprs = {"senior_spread": f"{drug_lookup.metrics['senior_spread']!r}D"}
    for name in _RATIOS:
        prior = (
            "NULL"
            if drug_lookup.metrics[name] is None
            else f"{drug_lookup.metrics[name]!r}D"
        )
        weighted_ratio = f"coalesce({name}_records * {name}_part / {name}_whole, 0)"
        ratio_exprs[name] = (
            f"({weighted_ratio} + {_PRIOR_RECORDS} * {prior}) / ({name}_records + {_PRIOR_RECORDS})"
        )
    return lookup_join(
        records,
        drug_lookup.with_rows(
            drug_lookup.rows.select(DRUG, *named_exprs(**ratio_exprs))
        ),
    )
