import os
from collections import Counter, defaultdict
from math import ceil
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimloom.llm import plans
from claimloom.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from claimloom.llm.packing_plan import (
    enumerate_patterns,
    fit_repeats,
    pack_best_fit,
    plan_sequences,
)
from claimloom.llm.tokens import Encoder
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_preserves_extra_columns,
    edge_case_rows,
    make_documents,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!'|<0ast\x00\x1f\x85\xa0 　éÉ×語😀",
    "  ",
    "'ll",
    "the",
    " the",
    "<|endoftext|>",
]


def tokenizer_file(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return Encoder(tokenizer_file(request.param).read_text(encoding="utf-8"))


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def collect_sequences(packed_rows, capacity):
    """Group pieces by sequence in offset order, asserting that they are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(previous.length for previous in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        max_size=6,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=24)
)
def test_packing_plan_includes_each_piece_exactly_once(counts):
    packed_counts = Counter()
    for lengths, repeats in plan_sequences(np.array([0, *counts])):
        assert 0 < sum(lengths) <= len(counts) and repeats > 0
        for length in lengths:
            packed_counts[length] += repeats
    assert [packed_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_fitted_patterns_use_fewer_sequences_than_best_fit():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    patterns, repeats = fit_repeats(enumerate_patterns(histogram), histogram)
    assert patterns.T.tolist() == [[4, 3, 3]] and repeats == pytest.approx([600])
    assert plan_sequences(histogram) == [((4, 3, 3), 600)]
    assert sum(repeats for _, repeats in pack_best_fit(histogram.tolist())) == 700


def test_edge_case_rows_round_trip_through_packing(spark, any_size):
    rows = edge_case_rows()
    packed_df = pack_pieces(
        tokenize_and_chunk(
            with_conflicting_columns(make_documents(spark, rows), "piece", "key"), 128
        ),
        128,
    )
    packed_rows = packed_df.collect()
    assert_same_rows([row[:5] for row in packed_rows], expected_pieces(rows, 128))
    expected = [
        (
            sequence_id,
            b"".join(row.ids for row in pieces),
            [row.offset for row in pieces],
        )
        for sequence_id, pieces in collect_sequences(packed_rows, 128).items()
    ]
    assert_same_rows(assemble_sequences(packed_df), expected)


def test_pieces_with_invalid_lengths_are_left_unassigned(spark):
    pieces_df = spark.createDataFrame([(None,), (0,), (9,), (8,)], "length int")
    assert_same_rows(
        pack_pieces(pieces_df, 8),
        [(None, None, None), (0, None, None), (9, None, None), (8, 0, 0)],
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    assert pack_pieces(tokenize_and_chunk(make_documents(spark, []))).collect() == []
    assert_preserves_extra_columns(
        pack_pieces,
        tokenize_and_chunk(make_documents(spark, edge_case_rows()[:16])),
        "offset",
    )


def test_plan_matches_tokenizer_ids_with_near_optimal_packing(spark, data_dir):
    rows = plans.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    packed_rows = plans.sequence_packing(spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*row, crc32(ids)) for *row, ids in expected_pieces(rows, 2048)],
    )
    assert (
        len(collect_sequences(packed_rows, 2048))
        <= ceil(sum(row.length for row in packed_rows) / 2048) + 1
    )
