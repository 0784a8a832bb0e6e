"""Remove duplicate word windows, detected by counting their Rabin-Karp hashes across the corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimloom.llm.arrays import (
    SECOND_BASE,
    Groups,
    Spans,
    TextBuffer,
    to_binary_column,
    group_hashes,
    hash_spans,
    merge_spans,
    rolling_hashes,
    to_span_column,
    split_words,
    segment_sums,
    window_starts,
    remove_spans,
)
from claimloom.llm.blocks import Block, BlockedCorpus
from claimloom.llm.frames import SPANS_TYPE
from claimloom.llm.parcels import Columns


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, text: str = "text"
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the input.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including
    repeats within a document and across identical rows. Null, empty and short texts have nothing removed. Document ids
    are ignored.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal half-open intervals of word positions) and
    ``kept_text``, which preserves the original whitespace around the remaining words.

    Each window is bucketed by one hash and counted within its bucket by an independent 64-bit hash. Buckets have a
    fixed size, so the false-positive probability per window stays near 1e-13 regardless of corpus size.
    """
    if window < 1:
        raise ValueError("a window has at least one word")

    def count_in_block(block: Block) -> tuple[np.ndarray, Columns]:
        _, hashes, starts, window_groups = _hash_windows(block.texts, window)
        fingerprints = rolling_hashes(hashes, starts, window, SECOND_BASE)[
            window_groups.first
        ]
        return window_groups.keys, [fingerprints, window_groups.counts]

    def flag_duplicates(fingerprints: np.ndarray, counts: np.ndarray) -> Columns:
        return [group_hashes(fingerprints).totals(counts) > 1]

    def remove_duplicates(block: Block, duplicate_flags: Columns) -> list:
        words, _, starts, window_groups = _hash_windows(block.texts, window)
        duplicate_starts = starts[
            duplicate_flags[0].astype(bool)[window_groups.inverse]
        ]
        removed_spans = merge_spans(
            duplicate_starts, duplicate_starts + window, words.bounds
        )
        byte_spans = Spans(
            words.starts[removed_spans.starts],
            words.ends[removed_spans.ends - 1],
            removed_spans.bounds,
        )
        return [
            np.diff(words.bounds),
            segment_sums(
                removed_spans.ends - removed_spans.starts, removed_spans.bounds
            ),
            to_span_column(removed_spans, words.bounds),
            to_binary_column(remove_spans(block.texts, byte_spans)).view(pa.string()),
        ]

    corpus = BlockedCorpus(docs, text)
    duplicates = corpus.ask(count_in_block, flag_duplicates, width=1)
    return corpus.annotate(
        remove_duplicates,
        f"n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_text string",
        duplicates,
    )


def _hash_windows(
    texts: TextBuffer, window: int
) -> tuple[Spans, np.ndarray, np.ndarray, Groups]:
    """Return the word spans, word hashes, window start indices, and windows grouped by hash."""
    words = split_words(texts)
    hashes = hash_spans(texts.data, words.starts, words.ends)
    starts = window_starts(words.bounds, window)
    return words, hashes, starts, group_hashes(rolling_hashes(hashes, starts, window))
