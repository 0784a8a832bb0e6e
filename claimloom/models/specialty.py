"""Naive Bayes classification of each prescriber's specialty from the drugs they prescribe."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit

from claimloom.functions.aggregates import named_exprs
from claimloom.models.holdout import held_out
from claimloom.operators.filters import filter_non_empty
from claimloom.operators.lookup import lookup_join, make_lookup
from claimloom.schema import DRUG, NPI, SPECIALTY
from claimloom.workspace import materialize, run_concurrently

_IS_TRAINING = "NOT held_out AND stated_type IS NOT NULL"


def classify_specialties(records: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Return each prescriber's most frequently stated specialty and their ``predicted_type``.

    Predictions can fill missing labels or flag mismatches for review. The model is a table of specialty-drug
    co-occurrence counts and can be any size. Each prescriber is scored against the specialties that share one of their
    drugs and against the majority class, which is also the fallback when none of their drugs was seen in training.
    """
    valid_df = filter_non_empty(records, NPI)
    labels_df = valid_df.groupBy(NPI).agg(
        *named_exprs(stated_type=f"mode(nullif({SPECIALTY}, ''), true)"), held_out()
    )
    prescriber_lookup, prescriber_drugs_df = run_concurrently(
        records.sparkSession,
        lambda: make_lookup(labels_df, [NPI]),
        lambda: materialize(
            valid_df.selectExpr(NPI, f"coalesce({DRUG}, '') AS drug").distinct()
        ),
    )
    class_counts_df = (
        prescriber_lookup.rows.filter(_IS_TRAINING)
        .groupBy("stated_type")
        .agg(*named_exprs(members="count(*)"))
    )
    majority_class = class_counts_df.orderBy(desc("members"), "stated_type").first()
    fallback = lit(majority_class and majority_class.stated_type).cast("string")
    if not majority_class:
        return prescriber_lookup.rows.withColumn("predicted_type", fallback)

    cooccurrence_df = materialize(
        lookup_join(prescriber_drugs_df, prescriber_lookup)
        .filter(_IS_TRAINING)
        .groupBy("drug", "stated_type")
        .count()
    )
    weights_df = cooccurrence_df.selectExpr(
        "drug", "stated_type", f"log1p(count / {smoothing!r}D) AS gain", "0 AS drugs"
    )
    vocabulary_df = cooccurrence_df.select(
        "drug", fallback, *named_exprs(gain="0D", drugs="1")
    ).distinct()
    weight_lookup = make_lookup(
        weights_df.union(vocabulary_df), ["drug"], drugs="sum(drugs)"
    )
    unseen_log_prob = f"ln({smoothing!r}D / (sum(count) + {smoothing * weight_lookup.metrics['drugs']!r}D))"
    specialties_df = (
        cooccurrence_df.groupBy("stated_type")
        .agg(*named_exprs(unseen=unseen_log_prob))
        .join(class_counts_df, "stated_type")
    )

    scores_df = (
        lookup_join(prescriber_drugs_df, weight_lookup)
        .groupBy(NPI, "stated_type")
        .agg(*named_exprs(gain="sum(gain)", drugs="sum(drugs)"))
    )
    predictions_df = (
        lookup_join(scores_df, make_lookup(specialties_df, ["stated_type"]))
        .withColumn("drugs", F.max("drugs").over(Window.partitionBy(NPI)))
        .groupBy(NPI)
        .agg(
            *named_exprs(
                best="min(struct(-round(ln(members) + drugs * unseen + gain, 9), stated_type)).stated_type"
            )
        )
    )
    classified_df = prescriber_lookup.rows.join(predictions_df, NPI, "left")
    return classified_df.select(
        NPI,
        "stated_type",
        "held_out",
        coalesce("best", fallback).alias("predicted_type"),
    )
