import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from claimloom.llm import plans
from claimloom.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from claimloom.llm.suffix_dedup import remove_repeated_bytes
from tests.compare import assert_same_rows
from tests.llm.brute_force import mark_repeated_windows, mask_to_spans, drop_masked
from tests.llm.corpora import (
    assert_preserves_extra_columns,
    edge_case_rows,
    make_documents,
    prose,
)

REPETITIVE_RUNS = st.lists(
    st.tuples(st.binary(min_size=1, max_size=4), st.integers(1, 40)), max_size=12
)


@settings(deadline=None, database=None)
@given(
    st.binary()
    | REPETITIVE_RUNS.map(
        lambda runs: b"".join(pattern * repeats for pattern, repeats in runs)
    )
)
@example(prose(1, 900).encode() + prose(1, 40).encode())
@example(bytes(random.Random(0).choices(b"\x00\xff", k=5000)))
def test_suffix_array_and_lcp_match_brute_force(content):
    data = np.frombuffer(content, np.uint8)
    expected = sorted(range(len(content)), key=lambda start: content[start:])
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(commonprefix([content[a:], content[b:]]))
        for a, b in zip([len(content), *expected], expected)
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


@pytest.mark.parametrize(("min_bytes", "crowd"), [(200, 64), (200, 1), (13, 64)])
def test_edge_case_rows_match_brute_force(spark, any_blocks, min_bytes, crowd):
    rows = edge_case_rows()
    texts = [(text or "").encode() for _, text in rows]
    expected = [
        (
            doc_id,
            len(data),
            sum(mask),
            mask_to_spans(mask),
            bytes(drop_masked(data, mask)),
        )
        for (doc_id, _), data, mask in zip(
            rows, texts, mark_repeated_windows(texts, min_bytes)
        )
    ]
    result = remove_repeated_bytes(
        make_documents(spark, rows), min_bytes, crowd=crowd
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            [*map(tuple, row.removed_spans)],
            bytes(row.kept_bytes),
        )
        for row in result
    ]
    assert_same_rows(actual, expected)


def test_splitting_multibyte_character_leaves_valid_text(spark):
    docs = make_documents(spark, [(1, "1abcdé!"), (2, "2abcdè?")])
    deduped_df = remove_repeated_bytes(docs, 4).select("kept_bytes", "kept_text")
    assert_same_rows(deduped_df, [(b"1\xa9!", "1!"), (b"2\xa8?", "2?")])


def test_matches_can_overlap_but_not_cross_document_boundaries(spark):
    docs = make_documents(
        spark, [(1, "abc"), (2, "def"), (3, "bcde"), (4, "zzzz"), (5, "yyyyy")]
    ).coalesce(1)
    removed_counts = remove_repeated_bytes(docs, 4).select("doc_id", "n_removed")
    assert_same_rows(removed_counts, [(1, 0), (2, 0), (3, 0), (4, 0), (5, 5)])


def test_empty_tables_and_conflicting_columns(spark):
    assert remove_repeated_bytes(make_documents(spark, [])).collect() == []
    assert remove_repeated_bytes(make_documents(spark, [(1, None)])).first()[2:] == (
        0,
        0,
        [],
        b"",
        "",
    )
    assert_preserves_extra_columns(
        remove_repeated_bytes, make_documents(spark, edge_case_rows()[:16]), "n_bytes"
    )


def test_plan_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = plans.read(spark, data_dir, "documents").collect()
    texts = [(row.text or "").encode() for row in rows]
    expected = [
        (
            row.doc_id,
            len(data),
            sum(mask),
            len(mask_to_spans(mask)),
            sha256(bytes(drop_masked(data, mask))).hexdigest(),
        )
        for row, data, mask in zip(rows, texts, mark_repeated_windows(texts, 200))
    ]
    assert_same_rows(plans.suffix_array_dedup(spark, data_dir), expected)
