"""Test models against exact solutions, simple baselines on holdout data, and injected effects."""

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from claimloom.models.adoption import predict_adoption
from claimloom.models.anomalies import score_prescribers
from claimloom.models.cost import predict_costs
from claimloom.models.forecast import forecast_claims
from claimloom.models.holdout import held_out
from claimloom.models.imputation import estimate_totals
from claimloom.models.price_effects import adjusted_price_effects
from claimloom.models.segments import FEATURE_COLUMNS, segment_prescribers
from claimloom.models.similarity import find_similar_prescribers
from claimloom.models.specialty import classify_specialties
from claimloom.plans.defaults import TRACKED_DRUG
from claimloom.plans.sql import statement
from claimloom.schema import (
    BRAND,
    CLAIMS,
    COST,
    DRUG,
    NPI,
    PATIENTS,
    PRODUCT_YEAR,
    SENIOR_CLAIMS,
    SENIOR_COST,
    SENIOR_FLAG,
    SENIOR_PATIENT_FLAG,
    SENIOR_PATIENTS,
    SPECIALTY,
    YEAR,
)
from claimloom.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.rows import to_dataframe, make_staged_record

PRICED_FILTER = (
    "NOT is_suppressed AND tot_clms > 0 AND tot_drug_cst > 0 AND prscrbr_npi <> ''"
)


@pytest.fixture
def odd_records(spark, odd_dir):
    return read_table(spark, odd_dir, "staged_records")


def to_pandas(df):
    return df.toArrow().to_pandas()


def all_positive(values):
    return bool((np.isfinite(values) & (values > 0)).all())


def mean_absolute_log_error(predicted, actual):
    return np.abs(np.log(predicted / actual)).mean()


def assert_exact_price_effects(records):
    pdf = to_pandas(records.where(PRICED_FILTER))
    prescriber_dummies = pd.get_dummies(pdf[NPI], dtype=float)
    product_ids = pdf.groupby(list(PRODUCT_YEAR), dropna=False).ngroup()
    design = (
        prescriber_dummies - prescriber_dummies.groupby(product_ids).transform("mean")
    ).to_numpy()
    log_rates = np.log(pdf[COST].astype(float) / pdf[CLAIMS]).to_numpy()
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]), design.T @ log_rates
    )

    result = to_pandas(adjusted_price_effects(records)).set_index(NPI).sort_index()
    assert result.num_records.to_dict() == prescriber_dummies.sum().to_dict()
    np.testing.assert_allclose(result.price_index, np.exp(effects), rtol=1e-3)


def test_price_effects_match_closed_form_solution(spark, data_dir):
    assert_exact_price_effects(read_table(spark, data_dir, "staged_records"))


def test_price_effects_match_closed_form_solution_on_edge_cases(
    odd_records, nothing_is_small
):
    assert_exact_price_effects(odd_records)


def test_price_effects_converge_on_chain_of_high_volume_prescribers(spark):
    rows = [
        make_staged_record(
            npi=str(n), drug=f"DRUG {n + offset}", cost=100 + 50 * offset
        )
        for n in range(12)
        for offset in (0, 1)
    ]
    assert_exact_price_effects(to_dataframe(spark, rows * 100))


def top_k_similarity_ratio(records):
    pairs = to_pandas(
        records.where("prscrbr_npi <> '' AND gnrc_name <> ''")
        .select(NPI, DRUG)
        .distinct()
    )
    drug_matrix = (
        pairs.assign(used=1.0).pivot(index=NPI, columns=DRUG, values="used").fillna(0)
    )
    drug_matrix = drug_matrix[drug_matrix.sum(axis=1) >= 5]
    intersections = drug_matrix.to_numpy() @ drug_matrix.to_numpy().T
    sizes = drug_matrix.to_numpy().sum(axis=1)
    jaccard = intersections / (sizes[:, None] + sizes - intersections) - np.eye(
        len(drug_matrix)
    )

    result = to_pandas(find_similar_prescribers(records))
    result = result.sort_values(
        [NPI, "similarity", "peer_npi"], ascending=[True, False, True]
    )
    prescriber_idx = drug_matrix.index.get_indexer(result[NPI])
    peer_idx = drug_matrix.index.get_indexer(result.peer_npi)
    assert (
        min(*prescriber_idx, *peer_idx) >= 0
        and not result.duplicated([NPI, "peer_npi"]).any()
    )
    assert all_positive(result.similarity) and np.array_equal(
        result.similarity, jaccard[prescriber_idx, peer_idx]
    )
    assert (result["rank"] == result.groupby(NPI).cumcount() + 1).all() and result[
        "rank"
    ].max() == 5
    return result.similarity.sum() / np.sort(jaccard, axis=1)[:, -5:].sum()


def test_similar_prescribers_approximate_exact_top_k(staged_records):
    assert top_k_similarity_ratio(staged_records) >= 0.95


def test_similar_prescribers_handle_edge_cases_and_identical_drug_sets(
    spark, odd_records
):
    identical_sets_df = to_dataframe(
        spark,
        [
            make_staged_record(npi=f"twin {n}", drug=drug)
            for n in range(700)
            for drug in "ABCDE"
        ],
    )
    assert top_k_similarity_ratio(odd_records.union(identical_sets_df)) >= 0.99


def test_similar_prescribers_do_not_depend_on_partitions_or_batch_sizes(
    spark, data_dir, configure
):
    records = read_table(spark, data_dir, "staged_records")
    expected = collect_rows(find_similar_prescribers(records, neighbourhood=32))
    configure("spark.sql.shuffle.partitions", 200)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert_same_rows(find_similar_prescribers(records, neighbourhood=32), expected)


def test_cost_model_beats_product_average_baseline_on_holdout(staged_records):
    pdf = (
        to_pandas(predict_costs(staged_records))
        .astype({COST: float})
        .fillna({BRAND: "?", DRUG: "?"})
    )
    train, test = (
        pdf[(pdf.held_out == is_holdout) & (pdf[COST] > 0)]
        for is_holdout in (False, True)
    )
    product_totals = train.groupby([BRAND, DRUG])[[COST, CLAIMS]].sum()
    rates = test.join(
        (product_totals[COST] / product_totals[CLAIMS]).rename("rate"), on=[BRAND, DRUG]
    ).rate
    baseline = test[CLAIMS] * rates.fillna(train[COST].sum() / train[CLAIMS].sum())
    assert all_positive(pdf.predicted_cost)
    assert mean_absolute_log_error(
        test.predicted_cost, test[COST]
    ) < 0.85 * mean_absolute_log_error(baseline, test[COST])


def test_cost_model_handles_edge_cases_without_holdout_leakage(odd_records, odd_dir):
    predictions = predict_costs(odd_records)
    assert_matches_sql(
        predictions.drop("predicted_cost"), odd_dir, statement("costable_records")
    )
    assert all_positive(to_pandas(predictions).predicted_cost)

    altered_df = odd_records.withColumn(COST, when(held_out(), 5).otherwise(col(COST)))
    assert_same_rows(predict_costs(altered_df).drop(COST), predictions.drop(COST))


def test_forecast_beats_naive_baseline(staged_records):
    pdf = to_pandas(forecast_claims(staged_records))
    test = pdf.dropna()
    assert all_positive(pdf.predicted_claims)
    assert mean_absolute_log_error(
        test.predicted_claims, test.next_claims
    ) <= 0.99 * mean_absolute_log_error(test.claims, test.next_claims)


def test_forecast_handles_edge_cases_without_temporal_leakage(odd_records, odd_dir):
    forecasts = forecast_claims(odd_records)
    assert_matches_sql(
        forecasts.drop("predicted_claims"), odd_dir, statement("claims_of_base_years")
    )
    assert all_positive(to_pandas(forecasts).predicted_claims)

    altered_forecasts = forecast_claims(
        odd_records.where(f"{YEAR} < 2021 OR tot_clms > 50")
    )
    assert_same_rows(
        *(
            df.where("base_year = 2020").drop("next_claims")
            for df in (altered_forecasts, forecasts)
        )
    )


def test_adoption_model_meets_auc_threshold(staged_records):
    test = (
        to_pandas(predict_adoption(staged_records, TRACKED_DRUG))
        .dropna()
        .astype({"adopted": bool})
    )
    num_positives = test.adopted.sum()
    num_negatives = (~test.adopted).sum()
    auc = (
        test.probability.rank()[test.adopted].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert auc >= (0.72 if num_positives >= 400 else 0.65)


def test_adoption_model_handles_edge_cases_without_temporal_leakage(
    odd_records, odd_dir
):
    predictions = predict_adoption(odd_records, TRACKED_DRUG)
    assert_matches_sql(
        predictions.drop("probability"), odd_dir, statement("adoption_outcomes")
    )
    assert to_pandas(predictions).probability.between(0, 1).all()

    altered_predictions = predict_adoption(
        odd_records.where(f"{YEAR} < 2021 OR gnrc_name = 'ZED'"), TRACKED_DRUG
    )
    assert_same_rows(
        *(
            df.where("base_year = 2020").drop("adopted")
            for df in (altered_predictions, predictions)
        )
    )


def test_specialty_classifier_beats_majority_class_baseline_on_holdout(staged_records):
    pdf = to_pandas(classify_specialties(staged_records))
    train_labels = pdf[~pdf.held_out].stated_type.dropna()
    test = pdf[pdf.held_out].dropna()
    assert pdf.predicted_type.isin(train_labels).all()
    baseline_accuracy = (test.stated_type == train_labels.mode()[0]).mean()
    assert (test.stated_type == test.predicted_type).mean() >= (
        2.5 if len(test) >= 1000 else 1.5
    ) * baseline_accuracy


def test_specialty_classifier_handles_edge_cases_without_holdout_leakage(
    odd_records, odd_dir
):
    predictions = classify_specialties(odd_records)
    assert_matches_sql(
        predictions.drop("predicted_type"), odd_dir, statement("stated_specialties")
    )

    altered_df = odd_records.withColumn(
        SPECIALTY, when(held_out(), "Secret").otherwise(col(SPECIALTY))
    )
    assert_same_rows(
        classify_specialties(altered_df).drop("stated_type"),
        predictions.drop("stated_type"),
    )


def test_specialty_classifier_does_not_truncate_drug_vocabulary(spark):
    def make_prescriptions(npi, specialty, drug_range):
        return spark.range(*drug_range).selectExpr(
            f"'{npi}' AS {NPI}", f"'{specialty}' {SPECIALTY}", f"string(id) {DRUG}"
        )

    common_df = make_prescriptions("1", "Broad", [270_000]).union(
        make_prescriptions("2", "Broad", [270_000])
    )
    rare_df = make_prescriptions("3", "Narrow", [-3, 0]).union(
        make_prescriptions("5", "Unknown", [-3, 0])
    )
    assert (
        classify_specialties(common_df.union(rare_df))
        .where("held_out")
        .first()
        .predicted_type
        == "Narrow"
    )


def test_segments_are_non_empty_compact_and_converged(staged_records):
    pdf = to_pandas(segment_prescribers(staged_records))
    log_features = np.log(pdf[list(FEATURE_COLUMNS)])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(pdf.segment).mean()
    distances = np.square(points.to_numpy()[:, None] - centroids.to_numpy()).sum(axis=2)
    assert list(centroids.index) == list(range(8))
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(pdf)), pdf.segment].sum()
        <= 0.28 * np.square(points.to_numpy()).sum()
    )


def test_segmentation_handles_edge_cases(odd_records, odd_dir):
    segmented_df = segment_prescribers(odd_records).where("segment BETWEEN 0 AND 7")
    assert_matches_sql(
        segmented_df.drop("segment"), odd_dir, statement("prescriber_traits")
    )


@pytest.mark.parametrize("npi", ["1", "0"])
def test_models_handle_a_single_record(spark, npi):
    records = to_dataframe(spark, [make_staged_record(npi=npi)])
    assert all_positive(to_pandas(predict_costs(records)).predicted_cost)
    assert collect_rows(forecast_claims(records).select("predicted_claims")) == [(20,)]
    assert 0 < predict_adoption(records, TRACKED_DRUG).first().probability < 1
    assert classify_specialties(records).first().predicted_type == (
        None if npi == "0" else "Family"
    )
    assert segment_prescribers(records).first().segment == 0


def test_imputation_recovers_suppressed_totals_within_tolerance(spark):
    rng = Random(0)
    records = []
    true_totals = Counter()

    def suppress(count):
        return None if 1 <= count <= 10 else count

    def get_suppression_flag(subtotal, total):
        return (
            "*"
            if suppress(subtotal) is None
            else "#" if suppress(total - subtotal) is None else ""
        )

    for i in range(4000):
        claims = 1 + int(rng.lognormvariate(3, 1))
        patients = max(1, round(claims * rng.uniform(0.2, 0.4)))
        senior_claims = round(claims * rng.uniform(0.5, 0.9))
        senior_patients = round(patients * senior_claims / claims)
        true_totals.update(
            {
                CLAIMS: claims,
                PATIENTS: patients,
                SENIOR_CLAIMS: senior_claims,
                SENIOR_PATIENTS: senior_patients,
            }
        )
        true_totals[SENIOR_COST] += 9 * senior_claims
        observed = {
            "claims": suppress(claims),
            "patients": suppress(patients),
            "cost": 9 * claims if i % 5 else None,
        }
        flags = {
            SENIOR_FLAG: get_suppression_flag(senior_claims, claims),
            SENIOR_PATIENT_FLAG: get_suppression_flag(senior_patients, patients),
        }
        observed |= (
            {}
            if flags[SENIOR_FLAG]
            else {SENIOR_CLAIMS: senior_claims, SENIOR_COST: 9 * senior_claims}
        )
        observed |= (
            {} if flags[SENIOR_PATIENT_FLAG] else {SENIOR_PATIENTS: senior_patients}
        )
        records.append(
            make_staged_record(**observed, **flags, fills=claims * rng.uniform(1, 2))
        )

    totals = to_pandas(estimate_totals(to_dataframe(spark, records))).set_index(
        "measure"
    )
    assert totals.index[totals.upper_bound.isna()].tolist() == [SENIOR_COST]
    totals = totals.fillna(np.inf)
    for measure, true_total in true_totals.items():
        row = totals.loc[measure]
        assert row.visible_total < row.lower_bound or measure == SENIOR_COST
        assert row.lower_bound <= true_total <= row.upper_bound
        assert abs(row.estimated_total - true_total) < 0.05 * (
            true_total - row.visible_total
        )


def test_null_cost_is_not_treated_as_zero_or_an_upper_bound(spark):
    priced_record = make_staged_record(
        claims=200, cost=1000, ge65_tot_clms=100, ge65_tot_drug_cst=500
    )
    totals = estimate_totals(
        to_dataframe(
            spark,
            [
                priced_record,
                make_staged_record(claims=200, cost=None, ge65_tot_clms=190),
            ],
        )
    )
    cost_totals = totals.where(col("measure") == SENIOR_COST).drop(
        DRUG, "measure", "num_records", "hidden_records"
    )
    assert collect_rows(cost_totals) == [(500, 500 + 190 * 5, 500, None)]


def test_estimated_totals_stay_within_bounds_on_edge_cases(odd_records):
    totals = to_pandas(estimate_totals(odd_records))
    assert (
        totals.groupby("measure").num_records.sum().tolist()
        == [odd_records.count()] * 5
    )
    assert totals.estimated_total.between(
        totals.lower_bound, totals.upper_bound.fillna(np.inf)
    ).all()


def test_injected_anomalies_rank_highest_with_correct_reasons(spark):
    rng = Random(0)

    def generate_records(
        npi, specialty, drug_specialty=None, volume=1, supply=1, cost=1
    ):
        for drug_idx in rng.sample(range(8), 5):
            claims = round(40 * volume * rng.uniform(0.7, 1.4))
            yield make_staged_record(
                npi=npi,
                specialty=specialty,
                drug=f"{drug_specialty or specialty} {drug_idx}",
                claims=claims,
                fills=claims,
                days=round(30 * claims * supply * rng.uniform(0.9, 1.1)),
                cost=claims * 10**drug_idx * cost * rng.uniform(0.9, 1.1),
            )

    normal_records = [
        record
        for n in range(200)
        for record in generate_records(str(n), ["Eye", "Heart"][n % 2])
    ]
    anomalous_records = [
        *generate_records("mix", "Eye", drug_specialty="Heart"),
        *generate_records("volume", "Eye", volume=8),
        *generate_records("supply", "Heart", supply=0.3),
        *generate_records("cost", "Heart", cost=3),
        next(generate_records("a single odd record", "Heart", cost=4)),
    ]
    top_ranked_df = score_prescribers(
        to_dataframe(spark, normal_records + anomalous_records)
    ).where("review_rank <= 4")
    assert_same_rows(
        top_ranked_df.select(NPI, "main_reason"),
        [(name, name) for name in ("mix", "volume", "supply", "cost")],
    )


def test_anomaly_scoring_ranks_every_prescriber_with_claims_on_edge_cases(odd_records):
    pdf = to_pandas(score_prescribers(odd_records)).sort_values("review_rank")
    with_claims_df = odd_records.where(
        "NOT is_suppressed AND tot_clms > 0 AND prscrbr_npi <> ''"
    )
    assert sorted(pdf[NPI]) == sorted(set(to_pandas(with_claims_df)[NPI]))
    assert pdf.review_rank.tolist() == list(range(1, len(pdf) + 1))
    assert (
        np.isfinite(pdf.anomaly_score).all()
        and pdf.anomaly_score.is_monotonic_decreasing
    )
