"""Forecast next year's claims for each prescriber and drug.

Growth, the change in log claims, is modelled as a ridge regression on the pair's claim volume and latest
change, plus a per-drug trend. A separate model is trained for each base year using no later data, so the
forecasts from the second-latest year serve as a backtest without data leakage.
"""

from functools import partial

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, first, ln

from claimloom.functions.aggregates import named_exprs
from claimloom.models.linear import fit_linear
from claimloom.operators.filters import filter_non_empty, filter_with_claims
from claimloom.operators.lookup import lookup_join, make_lookup
from claimloom.schema import DRUG, NPI, YEAR
from claimloom.workspace import materialize_with_metrics, run_concurrently

_FEATURES = (
    "ln(claims)",
    "ln(claims) - own_level",
    "coalesce(ln(claims / previous_claims), 0)",
)
_GROWTH = "greatest(-1, least(1, ln(next_claims / claims)))"
_PRIOR_PAIRS = 15


def forecast_claims(records: DataFrame) -> DataFrame:
    """Return ``predicted_claims`` from each of the last two years, with the actual ``next_claims`` where known."""
    year_window = Window.partitionBy(NPI, DRUG).orderBy(YEAR)
    yearly_df, metrics = materialize_with_metrics(
        filter_non_empty(filter_with_claims(records), NPI, DRUG)
        .groupBy(NPI, DRUG, YEAR)
        .agg(*named_exprs(claims="sum(tot_clms)"))
        .repartition(NPI)
        .withColumns(
            {
                "previous_claims": first("claims").over(
                    year_window.rangeBetween(-1, -1)
                ),
                "next_claims": first("claims").over(year_window.rangeBetween(1, 1)),
                "own_level": avg(ln("claims")).over(Window.partitionBy(NPI, YEAR)),
            }
        ),
        latest=f"coalesce(max({YEAR}), 0)",
        first_example=f"min(if(next_claims IS NULL, NULL, {YEAR}))",
    )
    forecast = partial(_forecast_from, yearly_df, metrics["first_example"])
    backtest_df, forecast_df = run_concurrently(
        records.sparkSession,
        partial(forecast, metrics["latest"] - 1),
        partial(forecast, metrics["latest"]),
    )
    return backtest_df.union(forecast_df)


def _forecast_from(
    yearly_df: DataFrame, first_example: int | None, base_year: int
) -> DataFrame:
    base_df = yearly_df.filter(f"{YEAR} = {base_year}")
    growth_expr = "0"
    if first_example is not None and first_example < base_year:
        train_df = yearly_df.filter(f"{YEAR} < {base_year} AND next_claims IS NOT NULL")
        regression_expr = fit_linear(
            LinearRegression(solver="normal", regParam=0.01),
            train_df,
            _FEATURES,
            _GROWTH,
        )
        trend_expr = f"sum({_GROWTH} - {regression_expr}) / (count(*) + {_PRIOR_PAIRS})"
        base_df = lookup_join(
            base_df,
            make_lookup(
                train_df.groupBy(DRUG).agg(*named_exprs(trend=trend_expr)), [DRUG]
            ),
            "left",
        )
        growth_expr = f"{regression_expr} + coalesce(trend, 0)"
    return base_df.selectExpr(
        NPI,
        DRUG,
        f"{YEAR} AS base_year",
        "claims",
        "next_claims",
        f"claims * exp({growth_expr}) AS predicted_claims",
    )
