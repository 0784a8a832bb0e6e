from hashlib import sha256

import pytest

from claimloom.llm import plans
from claimloom.llm.statements import REPEATED_WINDOWS_SQL
from claimloom.llm.substring_dedup import remove_repeated_windows
from tests.compare import assert_same_rows
from tests.llm.brute_force import (
    mark_repeated_windows,
    mask_to_spans,
    drop_masked,
    split_words,
)
from tests.llm.corpora import (
    assert_matches_statement,
    assert_preserves_extra_columns,
    edge_case_rows,
    make_documents,
)


@pytest.mark.parametrize("window", [2, 35])
def test_edge_case_rows_match_brute_force(spark, any_blocks, window):
    rows = edge_case_rows()
    word_lists = [split_words(text) for _, text in rows]
    expected = [
        (doc_id, len(words), sum(mask), mask_to_spans(mask), drop_masked(words, mask))
        for (doc_id, _), words, mask in zip(
            rows, word_lists, mark_repeated_windows(word_lists, window)
        )
    ]
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            [*map(tuple, row.removed_spans)],
            [*split_words(row.kept_text)],
        )
        for row in remove_repeated_windows(
            make_documents(spark, rows), window
        ).collect()
    ]
    assert_same_rows(actual, expected)


def test_preserves_whitespace_and_does_not_match_across_document_boundaries(spark):
    docs = make_documents(
        spark, [(1, "a\tb x y z\nc"), (2, "x  y z"), (3, "p q"), (4, "r"), (5, "p q r")]
    ).coalesce(1)
    deduped_df = remove_repeated_windows(docs, 3).select("doc_id", "kept_text")
    assert_same_rows(
        deduped_df, [(1, "a\tb \nc"), (2, ""), (3, "p q"), (4, "r"), (5, "p q r")]
    )


def test_empty_tables_and_conflicting_columns(spark):
    assert remove_repeated_windows(make_documents(spark, [])).collect() == []
    assert remove_repeated_windows(make_documents(spark, [(1, None)])).first()[2:] == (
        0,
        0,
        [],
        "",
    )
    assert_preserves_extra_columns(
        remove_repeated_windows, make_documents(spark, edge_case_rows()[:16]), "n_words"
    )


def test_plan_matches_brute_force(spark, data_dir):
    rows = plans.read(spark, data_dir, "documents").collect()
    word_lists = [split_words(row.text) for row in rows]
    expected = [
        (
            row.doc_id,
            len(words),
            sum(mask),
            sha256(" ".join(drop_masked(words, mask)).encode()).hexdigest(),
        )
        for row, words, mask in zip(
            rows, word_lists, mark_repeated_windows(word_lists, 35)
        )
    ]
    digests = plans.substring_dedup(spark, data_dir)
    assert_same_rows(digests, expected)
    assert_matches_statement(digests, data_dir, REPEATED_WINDOWS_SQL)
