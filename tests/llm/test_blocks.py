from collections import Counter

import numpy as np
import pytest

from claimloom.llm import blocks
from claimloom.llm.arrays import group_hashes, hash_spans, split_words, segment_sums
from claimloom.llm.frames import settle
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents


@pytest.mark.parametrize(("widest", "waves"), [(64, 1), (8, 2), (4, 3)])
def test_more_hops_shuffle_smaller_share_per_wave_with_same_counts(
    spark, configure, monkeypatch, widest, waves
):
    def group_words(block):
        words = split_words(block.texts)
        return (
            group_hashes(hash_spans(block.texts.data, words.starts, words.ends)),
            words.bounds,
        )

    def count_block_words(block):
        word_groups, _ = group_words(block)
        return word_groups.keys, [word_groups.keys, word_groups.counts]

    def sum_counts_per_document(block, responses):
        word_groups, bounds = group_words(block)
        return [segment_sums(responses[0][word_groups.inverse], bounds)]

    def materialize_and_record_size(messages_df):
        materialized_df = settle(messages_df)
        wave_sizes.append(materialized_df.groupBy().sum("length").first()[0])
        return materialized_df

    configure(blocks.BLOCK_BYTES_KEY, 1000)
    configure(blocks.MAX_FAN_OUT_KEY, widest)
    monkeypatch.setattr(blocks, "settle", materialize_and_record_size)
    texts = np.random.default_rng(0).integers(0, 2000, (100, 50)).astype(str).tolist()
    wave_sizes = []
    corpus = blocks.BlockedCorpus(
        make_documents(spark, list(enumerate(map(" ".join, texts)))), "text"
    )
    responses = corpus.ask(
        count_block_words,
        lambda keys, counts: [group_hashes(keys).totals(counts)],
        width=1,
    )

    counts = Counter(word for words in texts for word in words)
    expected = [
        (doc_id, sum(map(counts.get, words))) for doc_id, words in enumerate(texts)
    ]
    assert_same_rows(
        corpus.annotate(sum_counts_per_document, "total bigint", responses).drop(
            "text"
        ),
        expected,
    )
    assert (
        len(wave_sizes) == waves and max(wave_sizes) <= 1.25 * sum(wave_sizes) / waves
    )
