"""Linear models fitted with MLlib and scored in plain SQL, so that scoring stays in whole-stage codegen."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimloom.functions.aggregates import named_exprs


def fit_linear(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
) -> str:
    """Fit a model on the SQL expressions ``features`` and ``label``, and return its linear predictor as SQL."""
    feature_vector = array_to_vector(expr(f"array({', '.join(features)})"))
    model = estimator.fit(
        train_df.select(
            feature_vector.alias("features"), *named_exprs(label=f"double({label})")
        )
    )
    terms = [
        f"{weight!r}D * ({feature})"
        for weight, feature in zip(model.coefficients.toArray().tolist(), features)
    ]
    return f"({' + '.join([f'{model.intercept!r}D', *terms])})"
