import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from claimloom.llm import plans
from claimloom.llm.quality import (
    QualityModel,
    fit_quality_model,
    sample_labelled_texts,
    score_quality,
    compute_knn_scores,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_preserves_extra_columns,
    edge_case_rows,
    make_documents,
    prose,
)


def make_junk_text(seed, num_words):
    """Generate synthetic low-quality text."""
    return " ".join(f"{word.upper()}!!" for word in prose(seed, num_words).split())


def make_examples(spark, rows):
    return spark.createDataFrame(rows, "text string, label int")


@pytest.fixture(scope="module")
def voters(spark):
    rows = [(prose(seed, 80), 1) for seed in range(60)] + [
        (make_junk_text(seed, 80), 0) for seed in range(19)
    ]
    return fit_quality_model(
        make_examples(spark, [*rows, *rows[:5], (None, 0), ("no label", None)])
    )


def test_batched_knn_scores_match_brute_force():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((9000, 8)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = vectors[:600]
    model = QualityModel(
        np.eye(8), vectors[600:], rng.integers(0, 2, 8400).astype(float)
    )
    expected = []
    for similarities in queries @ model.vectors.T:
        nearest = np.argsort(similarities)[-5:]
        expected.append(
            np.average(model.labels[nearest], weights=similarities[nearest] ** 8)
        )
    assert compute_knn_scores(queries, model, 5) == pytest.approx(expected, abs=1e-5)


def test_knn_includes_all_tied_neighbours():
    model = QualityModel(
        np.eye(2),
        np.array([[1, 0]] * 4 + [[0, 1]], np.float32),
        np.array([1.0, 0, 0, 0, 1]),
    )
    assert compute_knn_scores(np.array([[1, 0]], np.float32), model, 1).tolist() == [
        0.25
    ]


def test_scores_full_text_and_uses_mean_label_for_blank_text(spark, voters):
    texts = [
        prose(99, 80),
        make_junk_text(99, 80),
        f"{prose(98, 500)} {make_junk_text(98, 30_000)}",
        None,
        "",
        " \n",
    ]
    scored = sorted(
        score_quality(make_documents(spark, list(enumerate(texts))), voters).collect()
    )
    assert [row.predicted for row in scored[:3]] == [1, 0, 0]
    assert [row.score for row in scored[3:]] == [0.75] * 3


def test_scores_all_edge_case_rows(spark, voters):
    scored_df = score_quality(make_documents(spark, edge_case_rows()), voters)
    valid_df = scored_df.filter(
        "score BETWEEN 0 AND 1 AND predicted = int(score >= 0.3)"
    )
    assert_same_rows(valid_df.select("doc_id", "text"), edge_case_rows())


def test_ignores_null_labels_and_caps_sample_size(spark):
    docs = make_documents(
        spark, [(1, "a"), (2, "b"), (None, "c"), *[(3, f"text {i}") for i in range(50)]]
    )
    labels = spark.createDataFrame(
        [(1, 0), (1, 1), (2, None), (None, 1), (3, 1)], "doc_id bigint, quality int"
    )
    labelled_df = sample_labelled_texts(docs, labels)
    assert_same_rows(labelled_df.filter("length(text) = 1"), [("a", 0.5)])
    assert len(fit_quality_model(labelled_df, most=7).vectors) == 7


def test_empty_tables_and_conflicting_columns(spark, voters):
    docs = make_documents(spark, edge_case_rows()[:16])
    assert score_quality(make_documents(spark, []), voters).collect() == []
    assert {
        row.score
        for row in score_quality(
            docs, fit_quality_model(make_examples(spark, []))
        ).collect()
    } == {0.5}
    assert_preserves_extra_columns(lambda df: score_quality(df, voters), docs, "score")


def test_plan_is_accurate_on_held_out_rows_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels = plans.read(spark, data_dir, "labels")
    scored_df = plans.quality_classifier(spark, data_dir)
    held_out_df = scored_df.filter("held_out").join(labels, "doc_id")
    recalls = (
        held_out_df.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(recalls) == 2 and min(recall for _, recall in recalls) >= 0.9

    flipped_labels = labels.withColumn(
        "quality", F.abs(plans.in_fold(0).cast("int") - col("quality"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert_same_rows(plans.quality_classifier(spark, str(tmp_path)), scored_df)
