"""Predict a record's expected cost from its product, volume, state and year.

Log cost per claim is modelled as a per-product mean, plus a slope times the deviation of the record's log supply
per claim from the product average, plus corrections for product, state and year. The corrections are means of
clipped residuals, which also offsets the influence of outliers on the product means. Fitting takes two
aggregations over the training rows and does not shuffle individual records.
"""

from pyspark.sql import DataFrame

from claimloom.functions.aggregates import named_exprs
from claimloom.functions.text import hash_sql
from claimloom.models.holdout import held_out
from claimloom.operators.filters import filter_with_claims
from claimloom.operators.lookup import lookup_join, make_lookup
from claimloom.schema import (
    BRAND,
    CLAIMS,
    COST,
    DAYS,
    DRUG,
    FILLS,
    NPI,
    PRODUCT_YEAR,
    STATE,
    YEAR,
)

_IS_TRAINING = f"NOT held_out AND {COST} > 0"
_CORRECTION_KEYS = {"product": (BRAND, DRUG), "state": (STATE,), "year": (YEAR,)}
_ERROR_CLIP = 0.4
_PRIOR_ROWS = 3
_SUPPLY_CLIP = 2.5


def predict_costs(records: DataFrame) -> DataFrame:
    """Return ``predicted_cost`` for every record with claims, including those with no actual cost."""
    log_supply = f"coalesce(ln(double({FILLS}) / {CLAIMS}), ln({DAYS} / 30 / {CLAIMS}))"
    features_df = filter_with_claims(records).select(
        NPI,
        *PRODUCT_YEAR,
        STATE,
        CLAIMS,
        COST,
        held_out(),
        *named_exprs(
            log_rate=f"ln(double({COST}) / {CLAIMS})",
            supply=f"if(abs({log_supply}) < {_SUPPLY_CLIP}, {log_supply}, NULL)",
        ),
    )
    predicted_log_rate = " + ".join(
        ["base", *(f"coalesce({term}_correction, 0)" for term in _CORRECTION_KEYS)]
    )
    return _with_corrections(_with_baseline(features_df)).selectExpr(
        NPI,
        *PRODUCT_YEAR,
        CLAIMS,
        COST,
        "held_out",
        f"{CLAIMS} * exp({predicted_log_rate}) AS predicted_cost",
    )


def _with_baseline(df: DataFrame) -> DataFrame:
    """Add the ``base`` prediction from product and supply. Unseen products use the branded or unbranded mean."""
    agg_exprs = named_exprs(
        level="avg(log_rate)",
        usual_supply="avg(supply)",
        covariation="regr_sxy(log_rate, supply)",
        variation="regr_sxx(log_rate, supply)",
    )
    product_lookup = make_lookup(
        df.filter(_IS_TRAINING).groupBy(BRAND, DRUG).agg(*agg_exprs),
        [BRAND, DRUG],
        slope="coalesce(sum(covariation) / (sum(variation) + 1), 0)",
        supply="coalesce(avg(usual_supply), 0)",
        unbranded=f"coalesce(avg(if({BRAND} = {DRUG}, level, NULL)), avg(level), 0)",
        branded=f"coalesce(avg(if({BRAND} = {DRUG}, NULL, level)), avg(level), 0)",
    )
    params = {
        name: f"{float(value)!r}D" for name, value in product_lookup.metrics.items()
    }
    intercept = f"coalesce(level, if({BRAND} = {DRUG}, {params['unbranded']}, {params['branded']}))"
    centered_supply = (
        f"coalesce(supply - coalesce(usual_supply, {params['supply']}), 0)"
    )
    return lookup_join(df, product_lookup, "left").selectExpr(
        "*", f"{intercept} + {params['slope']} * {centered_supply} AS base"
    )


def _with_corrections(df: DataFrame) -> DataFrame:
    """Add a ``<term>_correction`` column per term, shrunk towards 0 for groups with few training rows."""
    key_exprs = {
        f"{term}_key": hash_sql([f"'{term}'", *columns])
        for term, columns in _CORRECTION_KEYS.items()
    }
    df = df.select("*", *named_exprs(**key_exprs))
    clipped_residual = (
        f"greatest(-{_ERROR_CLIP}D, least({_ERROR_CLIP}D, log_rate - base))"
    )
    correction_lookup = make_lookup(
        df.filter(_IS_TRAINING)
        .selectExpr(f"{clipped_residual} AS error", *key_exprs)
        .selectExpr("error", f"explode(array({', '.join(key_exprs)})) AS key")
        .groupBy("key")
        .agg(*named_exprs(correction=f"sum(error) / (count(*) + {_PRIOR_ROWS})")),
        ["key"],
    )
    for term in _CORRECTION_KEYS:
        term_lookup = correction_lookup.renamed(
            {"key": f"{term}_key", "correction": f"{term}_correction"}
        )
        df = lookup_join(df, term_lookup, "left")
    return df
