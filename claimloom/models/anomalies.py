"""Rank prescribers for review by how anomalous they are within their specialty.

Four signals are computed per prescriber. Volume, supply and cost compare each record with others for the same
product and year, so an expensive drug is not anomalous in itself. Drug mix measures how rarely the specialty
prescribes the prescriber's drugs. Signals based on few records are shrunk towards the mean; otherwise sampling noise
would push small practices to the top. Each signal is standardized to a z-score within the specialty, and the anomaly
score is the L2 norm of the z-scores.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr

from claimloom.functions.aggregates import named_exprs
from claimloom.functions.text import normalize_name
from claimloom.operators.filters import filter_non_empty, filter_with_claims
from claimloom.operators.lookup import Lookup, lookup_join, make_lookup
from claimloom.operators.ranking import with_position
from claimloom.schema import (
    CLAIMS,
    COST,
    DAYS,
    DRUG,
    FILLS,
    NPI,
    PRODUCT_YEAR,
    SPECIALTY,
)
from claimloom.workspace import materialize, materialize_with_metrics

_RECORD_SIGNALS = {
    "volume": f"ln({CLAIMS})",
    "supply": f"ln({DAYS} / {CLAIMS})",
    "cost": f"ln({COST}) - ln({FILLS})",
}
SIGNALS = ("mix", *_RECORD_SIGNALS)

# Only high values count: low volume or a very typical drug mix does not warrant a review.
_ONE_SIDED_SIGNALS = ("mix", "volume")
_PRIOR_RECORDS = 10
_PRIOR_DRUGS = 5
_PRIOR_PEERS = 20


def score_prescribers(records: DataFrame) -> DataFrame:
    """Return z-scores, ``anomaly_score``, ``main_reason`` and ``review_rank`` for each prescriber with claims."""
    claim_records = filter_non_empty(filter_with_claims(records), NPI)
    scored = _standardize(
        _with_drug_mix_signal(
            make_lookup(_build_profiles(claim_records), [NPI]), claim_records
        )
    )
    magnitudes = {
        name: (
            f"greatest({name}_z, 0)" if name in _ONE_SIDED_SIGNALS else f"abs({name}_z)"
        )
        for name in SIGNALS
    }
    reasons = ", ".join(
        f"struct({magnitude} AS size, '{name}' AS name)"
        for name, magnitude in magnitudes.items()
    )
    scored = scored.selectExpr(
        "*",
        f"sqrt({' + '.join(f'pow({magnitude}, 2)' for magnitude in magnitudes.values())}) AS anomaly_score",
        f"greatest({reasons}).name AS main_reason",
    )
    return with_position(scored, [desc("anomaly_score"), asc(NPI)]).withColumnRenamed(
        "position", "review_rank"
    )


def _build_profiles(records: DataFrame) -> DataFrame:
    """Compute each prescriber's peer group, first drug and smoothed mean deviations from the product-year averages."""
    signals = records.select(
        NPI, SPECIALTY, CLAIMS, *PRODUCT_YEAR, *named_exprs(**_RECORD_SIGNALS)
    )
    baselines = signals.groupBy(*PRODUCT_YEAR).agg(
        *named_exprs(**{f"usual_{name}": f"avg({name})" for name in _RECORD_SIGNALS})
    )
    deviations = {
        name: f"sum({name} - usual_{name}) / (count({name}) + {_PRIOR_RECORDS})"
        for name in _RECORD_SIGNALS
    }
    return (
        lookup_join(signals, make_lookup(baselines, PRODUCT_YEAR))
        .groupBy(NPI)
        .agg(
            *named_exprs(
                peer_group=f"mode(nullif({SPECIALTY}, ''), true)",
                num_records="count(*)",
                total_claims=f"sum({CLAIMS})",
                first_drug=f"min(coalesce({DRUG}, ''))",
                **deviations,
            )
        )
        .withColumn("peer_group", normalize_name("peer_group"))
    )


def _with_drug_mix_signal(profiles: Lookup, records: DataFrame) -> DataFrame:
    """Add ``mix``: the leave-one-out surprisal of the prescriber's drugs relative to the peer group average."""
    prescriber_drugs = materialize(
        lookup_join(
            records.selectExpr(NPI, f"coalesce({DRUG}, '') AS drug").distinct(),
            profiles,
        )
    )
    overall_rate = (
        F.sum("users").over(Window.partitionBy("drug")) / profiles.metrics["row_count"]
    )
    peer_window = Window.partitionBy("peer_group")
    smoothed_share = (
        f"(users - 1 + {_PRIOR_PEERS} * overall) / (members - 1 + {_PRIOR_PEERS})"
    )
    surprisals = (
        prescriber_drugs.groupBy("peer_group", "drug")
        .agg(*named_exprs(users="count(*)", first_uses="count_if(drug = first_drug)"))
        .withColumns(
            {"members": F.sum("first_uses").over(peer_window), "overall": overall_rate}
        )
        .withColumn("surprisal", expr(f"-ln({smoothed_share})"))
        .withColumn(
            "usual",
            F.sum(expr("users * surprisal")).over(peer_window)
            / F.sum("users").over(peer_window),
        )
        .selectExpr("peer_group", "drug", "surprisal - usual AS excess")
    )
    return (
        lookup_join(prescriber_drugs, make_lookup(surprisals, ["peer_group", "drug"]))
        .groupBy(*profiles.rows.drop("first_drug").columns)
        .agg(*named_exprs(mix=f"sum(excess) / (count(*) + {_PRIOR_DRUGS})"))
    )


def _standardize(profiles: DataFrame) -> DataFrame:
    """Convert signals to z-scores, shrinking the mean and variance of small peer groups towards the global values."""
    moments = {
        f"{name}_{power}": f"pow({name}, {power})"
        for name in SIGNALS
        for power in (1, 2)
    }
    profiles, global_moments = materialize_with_metrics(
        profiles,
        **{moment: f"coalesce(avg({sql}), 0)" for moment, sql in moments.items()},
    )
    smoothed_moments = {
        moment: f"(coalesce(sum({sql}), 0) + {_PRIOR_PEERS * global_moments[moment]!r}D) / (count({sql}) + {_PRIOR_PEERS})"
        for moment, sql in moments.items()
    }
    peer_moments = make_lookup(
        profiles.groupBy("peer_group").agg(*named_exprs(**smoothed_moments)),
        ["peer_group"],
    )
    # Round so that nondeterministic floating-point summation order does not affect the ranking.
    z_scores = {
        f"{name}_z": f"coalesce(round(({name} - {name}_1) / sqrt(greatest({name}_2 - pow({name}_1, 2), 1e-6)), 6), 0)"
        for name in SIGNALS
    }
    return lookup_join(profiles, peer_moments).select(
        NPI, "peer_group", "num_records", "total_claims", *named_exprs(**z_scores)
    )
