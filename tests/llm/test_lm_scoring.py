from zlib import crc32

import pytest
from pyspark.sql.functions import col, lit

from claimloom.llm import plans
from claimloom.llm.lm_scoring import score_texts
from tests.compare import assert_same_rows
from tests.llm.brute_force import NgramModel
from tests.llm.corpora import (
    assert_preserves_extra_columns,
    edge_case_rows,
    make_documents,
)


@pytest.mark.parametrize("order", [2, 4])
def test_automaton_scores_match_reference_model(spark, any_blocks, order):
    rows = edge_case_rows()
    model = NgramModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 3], order
    )
    scored_df = score_texts(make_documents(spark, rows), col("doc_id") % 3 != 0, order)
    assert_same_rows(scored_df, [(*row, *model.scores(row[1])) for row in rows])


def test_reference_model_probabilities_sum_to_one_for_any_history():
    model = NgramModel(["a b a c", "a b b", "", "c a b"], 3)
    for history in [
        (" start", " start"),
        (" start", "a"),
        ("a", "b"),
        ("c", "c"),
        ("new", "new"),
    ]:
        assert sum(
            model.probability(history, word) for word in [*model.counts, "unseen"]
        ) == pytest.approx(1)


def test_scores_are_zero_without_training_rows(spark):
    scored_df = score_texts(
        make_documents(spark, [(1, "a b"), (2, None)]), lit(False)
    ).drop("text")
    assert_same_rows(scored_df, [(1, 3, 0, 0, 0.0, 0.0), (2, 1, 0, 0, 0.0, 0.0)])


def test_handles_empty_input_and_conflicting_columns(spark):
    assert score_texts(make_documents(spark, [])).collect() == []
    assert_preserves_extra_columns(
        score_texts, make_documents(spark, edge_case_rows()[:16]), "score"
    )


def test_plan_matches_brute_force_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    docs = plans.read(spark, data_dir, "documents").collect()
    rows = [
        (doc.doc_id, crc32(str(doc.doc_id).encode()) % 5 == 1, doc.text) for doc in docs
    ]
    model = NgramModel([text for _, held_out, text in rows if not held_out], 3)
    scored_rows = plans.lm_scoring(spark, data_dir).collect()
    assert_same_rows(
        map(tuple, scored_rows),
        [(doc_id, held_out, *model.scores(text)) for doc_id, held_out, text in rows],
    )
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
