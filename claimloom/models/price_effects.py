"""Estimate each prescriber's price effect, adjusted for product and year mix.

The model is ``log(cost per claim) = a[product and year] + b[prescriber]``, fitted by least squares with a
ridge penalty on ``b``. Given ``a``, each ``b`` is a shrunken mean, so ``b`` is eliminated and the linear system
for ``a`` is solved by matrix-free conjugate gradients. Each matrix-vector product is one pass over the
prescriber-product pairs, without reshuffling them: a sum per prescriber followed by a sum per product.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from claimloom.errors import JobError
from claimloom.functions.aggregates import named_exprs
from claimloom.functions.text import hash_sql
from claimloom.operators.filters import filter_non_empty, filter_priced
from claimloom.operators.lookup import Lookup, lookup_join, make_lookup
from claimloom.schema import NPI, PRODUCT_YEAR
from claimloom.workspace import cached, materialize

_MAX_ITERATIONS = 1000
_UNEXPLAINED_EXPR = "log_rates - weight * effect"
_PRECONDITIONED_RESIDUAL = "(residual / size)"


def adjusted_price_effects(
    records: DataFrame, penalty: float = 5.0, tolerance: float = 9e-4
) -> DataFrame:
    """Return each prescriber's ``price_index``, ``exp(b)``, with ``b`` within ``tolerance`` of the optimum."""
    pairs_df = (
        filter_non_empty(filter_priced(records), NPI)
        .groupBy(NPI, expr(f"{hash_sql(PRODUCT_YEAR)} AS product"))
        .agg(
            *named_exprs(
                weight="count(*)", log_rates="sum(ln(double(tot_drug_cst) / tot_clms))"
            )
        )
        .withColumn("num_records", F.sum("weight").over(Window.partitionBy(NPI)))
        .withColumn("pull", expr(f"1 / (num_records + {float(penalty)}D)"))
    )
    with cached(pairs_df):
        product_effects = _fit_product_effects(pairs_df, penalty * tolerance)
        return materialize(
            lookup_join(pairs_df, product_effects)
            .groupBy(NPI, "num_records")
            .agg(*named_exprs(price_index=f"exp(sum(pull * ({_UNEXPLAINED_EXPR})))"))
        )


def _fit_product_effects(pairs_df: DataFrame, residual_tolerance: float) -> Lookup:
    """Fit product effects with Chronopoulos-Gear (1989) conjugate gradients, which needs one pass per iteration.

    The per-prescriber sums of the weighted preconditioned residual are the residuals of the equivalent system for
    ``b``. That system's rows sum to the penalty and only its diagonal is positive, so the error in any ``b`` is at
    most the largest absolute sum divided by the penalty. This bound is the convergence criterion.
    """
    means_df = pairs_df.groupBy("product").agg(
        *named_exprs(
            size="sum(weight)",
            effect="sum(log_rates) / sum(weight)",
            direction="0D",
            image="0D",
        )
    )
    initial_df = _absorb_prescriber_effects(
        pairs_df, make_lookup(means_df, ["product"]), _UNEXPLAINED_EXPR
    )
    state = make_lookup(
        initial_df.withColumnRenamed("swept", "residual").drop("largest_sum"),
        ["product"],
    )

    prev_residual_norm_sq = step_size = 0.0
    for _ in range(_MAX_ITERATIONS):
        state = make_lookup(
            _absorb_prescriber_effects(
                pairs_df, state, f"weight * {_PRECONDITIONED_RESIDUAL}"
            ),
            ["product"],
            fit=f"sum(residual * {_PRECONDITIONED_RESIDUAL})",
            curvature=f"sum(swept * {_PRECONDITIONED_RESIDUAL})",
            worst="coalesce(max(largest_sum), 0)",
        )
        if state.metrics["worst"] <= residual_tolerance:
            return state
        residual_norm_sq = state.metrics["fit"]
        beta = (
            residual_norm_sq / prev_residual_norm_sq if prev_residual_norm_sq else 0.0
        )
        step_size = residual_norm_sq / (
            state.metrics["curvature"]
            - (beta * residual_norm_sq / step_size if step_size else 0.0)
        )
        prev_residual_norm_sq = residual_norm_sq
        state = state.with_rows(_conjugate_gradient_step(state.rows, beta, step_size))
    raise JobError(f"the price effects did not converge in {_MAX_ITERATIONS} steps")


def _absorb_prescriber_effects(
    pairs_df: DataFrame, state: Lookup, value_expr: str
) -> DataFrame:
    """Add ``swept`` to the solver state: the per-product sum of ``value_expr`` net of prescriber effects."""
    contributions_df = (
        lookup_join(pairs_df, state)
        .selectExpr(
            NPI, "product", "weight * pull AS absorbed", f"{value_expr} AS amount"
        )
        .selectExpr("*", f"sum(amount) OVER (PARTITION BY {NPI}) AS own_sum")
        .selectExpr(
            "product",
            "amount - absorbed * own_sum AS swept",
            "abs(own_sum) AS largest_sum",
        )
    )
    passthrough_aggs = {
        column: f"max({column})" for column in state.rows.columns if column != "product"
    }
    return (
        contributions_df.unionByName(state.rows, allowMissingColumns=True)
        .groupBy("product")
        .agg(
            *named_exprs(
                swept="sum(swept)", largest_sum="max(largest_sum)", **passthrough_aggs
            )
        )
    )


def _conjugate_gradient_step(
    state_df: DataFrame, beta: float, step_size: float
) -> DataFrame:
    direction = f"({_PRECONDITIONED_RESIDUAL} + {beta!r}D * direction)"
    matvec = f"(swept + {beta!r}D * image)"
    return state_df.selectExpr(
        "product",
        "size",
        f"effect + {step_size!r}D * {direction} AS effect",
        f"residual - {step_size!r}D * {matvec} AS residual",
        f"{direction} AS direction",
        f"{matvec} AS image",
    )
