"""K-means segmentation of prescribers by claim volume, distinct drug count and cost per claim."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from claimloom.functions.aggregates import named_exprs
from claimloom.functions.numbers import cost_per_claim
from claimloom.operators.filters import filter_non_empty, filter_priced
from claimloom.schema import DRUG, NPI
from claimloom.workspace import materialize_with_metrics

FEATURE_COLUMNS = ("total_claims", "drugs", "cost_per_claim")


def segment_prescribers(
    records: DataFrame, segments: int = 8, seed: int = 0
) -> DataFrame:
    """Return each prescriber's features and ``segment``, clustering on standardised log-transformed features."""
    prescribers_df, metrics = materialize_with_metrics(
        filter_non_empty(filter_priced(records), NPI, DRUG)
        .groupBy(NPI)
        .agg(
            *named_exprs(total_claims="sum(tot_clms)", drugs=f"count(DISTINCT {DRUG})"),
            cost_per_claim("sum(tot_drug_cst)", "sum(tot_clms)").alias(
                "cost_per_claim"
            ),
        )
        .sortWithinPartitions(NPI),
        **{f"mean_{feature}": f"avg(ln({feature}))" for feature in FEATURE_COLUMNS},
        **{
            f"spread_{feature}": f"stddev_pop(ln({feature}))"
            for feature in FEATURE_COLUMNS
        },
    )
    if not metrics["row_count"]:
        return prescribers_df.withColumn("segment", lit(0))

    scaled_exprs = [
        f"(ln({feature}) - {metrics[f'mean_{feature}']!r}D) / {metrics[f'spread_{feature}'] or 1.0!r}D"
        for feature in FEATURE_COLUMNS
    ]
    features_df = prescribers_df.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(scaled_exprs)})"))
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=segments,
        seed=seed,
        maxIter=100,
        tol=0.01,
        solver="row",
        predictionCol="segment",
    ).fit(features_df)
    return model.transform(features_df).drop("features")
