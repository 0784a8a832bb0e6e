"""Text scoring with a smoothed n-gram model of the corpus, represented as a weighted automaton with failure arcs.

Every history seen in training is a state. An arc consumes a token that followed the history; the failure arc leads to
the history without its oldest token and carries the backoff weight (Allauzen, Mohri and Roark, 2003).

The model is not pruned, so the automaton grows with the corpus and is never assembled on one machine. N-grams are
counted in buckets, and each block of documents receives only the states and arcs that its texts can reach.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from claimloom.llm.arrays import (
    GOLDEN,
    Groups,
    TextBuffer,
    group_hashes,
    argsort_hashes,
    hash_spans,
    lower_ascii,
    mix64,
    segment_ids,
    concat_ranges,
    split_words,
    segment_sums,
)
from claimloom.llm.blocks import Block, BlockedCorpus, BlockResponses
from claimloom.llm.parcels import Columns

_START, _END = 1, 2
_ROOT_STATE = 0
_PSEUDO_COUNT = 0.5
_LANE_TOKENS = 32


class _Tokens(NamedTuple):
    """Token hashes for a batch of texts, with each text wrapped in start and end markers."""

    hashes: np.ndarray
    bounds: np.ndarray


class _Smoothing(NamedTuple):
    """Smoothing parameters: the training token count, the vocabulary size, and the discounts for orders 2 and up."""

    tokens: int
    vocabulary: int
    discounts: list[float]

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + _PSEUDO_COUNT) / (
            self.tokens + _PSEUDO_COUNT * (self.vocabulary + 1)
        )


class _Automaton(NamedTuple):
    """A weighted automaton: arcs sorted by key, one failure arc per state, and the start state."""

    arc_keys: np.ndarray
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray
    start: int


def score_texts(
    docs: DataFrame, train: Column | None = None, order: int = 3, text: str = "text"
) -> DataFrame:
    """Train an n-gram model on the rows where ``train`` is true (all by default), and score every row with it.

    Text is split on ASCII whitespace, with A to Z lowercased and an end marker appended; a null or empty text has only
    the end marker. Duplicate rows are each counted, and a null ``train`` is treated as false. Words and n-grams are
    compared by 64-bit hash. If there are no training rows, every score is 0.

    Smoothing is interpolated absolute discounting, with each order's discount estimated from the n-grams seen once and
    twice. The base model is the unigram ``(c + 0.5) / (N + 0.5 * (V + 1))``, which treats all out-of-vocabulary words
    as one token.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (N), ``base_score`` (the text's log10
    probability under the unigram model) and ``score`` (the same under the full model).
    """
    if order < 2:
        raise ValueError(
            "the order must be at least 2; base_score is the unigram's score"
        )
    corpus = BlockedCorpus(
        docs, text, train=lit(True) if train is None else train.eqNullSafe(True)
    )
    ngram_counts: list[BlockResponses] = []
    for n in range(order, 0, -1):
        ngram_counts.insert(0, _count_ngrams(corpus, n, *ngram_counts[:1]))
    smoothing = _estimate_smoothing(ngram_counts)

    def score_block(block: Block, *statistics: Columns) -> list:
        tokens = _tokenize(block.texts)
        ngrams = [_group_ngrams(tokens, n) for n in range(1, order + 1)]
        token_ids = ngrams[0].inverse
        counts = statistics[0][0]
        is_scored = tokens.hashes != _START
        row_indices = segment_ids(tokens.bounds)
        log_probs = _traverse(
            _build_automaton(ngrams, statistics, smoothing),
            token_ids,
            ~is_scored,
            order - 1,
        )
        return [
            np.diff(tokens.bounds) - 1,
            segment_sums(is_scored & (counts > 0)[token_ids], tokens.bounds),
            np.full(len(block.rows), smoothing.tokens),
            np.bincount(
                row_indices, np.log10(smoothing.unigram(counts))[token_ids] * is_scored
            ),
            np.bincount(row_indices, log_probs),
        ]

    result_ddl = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return corpus.annotate(score_block, result_ddl, *ngram_counts)


def _tokenize(texts: TextBuffer) -> _Tokens:
    words = split_words(texts)
    bounds = words.bounds + 2 * np.arange(len(words.bounds))
    hashes = np.full(bounds[-1], _END, np.uint64)
    hashes[bounds[:-1]] = _START
    positions = concat_ranges(bounds[:-1] + 1, np.diff(words.bounds))
    hashes[positions] = hash_spans(lower_ascii(texts).data, words.starts, words.ends)
    return _Tokens(hashes, bounds)


def _group_ngrams(tokens: _Tokens, n: int) -> Groups:
    """Group the n-grams ending at each token by hash, left-padding each text with start markers."""
    keys = tokens.hashes
    for _ in range(n - 1):
        keys = mix64(np.roll(keys, 1) * GOLDEN + tokens.hashes)
        keys[tokens.bounds[:-1]] = _START
    return group_hashes(keys)


def _count_ngrams(
    corpus: BlockedCorpus, n: int, *higher_order_counts: BlockResponses
) -> BlockResponses:
    """Return the training count, distinct successor count and ownership flag for each block's n-grams.

    Each n-gram seen in training is owned by exactly one block, which counts it as a successor of its history.
    """

    def count_in_block(
        block: Block, *higher_order_stats: Columns
    ) -> tuple[np.ndarray, Columns]:
        tokens = _tokenize(block.texts)
        ngrams = _group_ngrams(tokens, n)
        train_mask = np.repeat(block.rows["train"].to_numpy(), np.diff(tokens.bounds))
        successor_counts = np.zeros(len(ngrams.keys), np.int64)
        for _, _, is_owner in higher_order_stats:
            ends = _group_ngrams(tokens, n + 1).first[is_owner > 0]
            successor_counts += np.bincount(
                ngrams.inverse[ends - 1], minlength=len(ngrams.keys)
            )
        return ngrams.keys, [
            ngrams.keys,
            np.bincount(ngrams.inverse[train_mask], minlength=len(ngrams.keys)),
            successor_counts,
        ]

    def count_in_corpus(
        keys: np.ndarray, counts: np.ndarray, successor_counts: np.ndarray
    ) -> Columns:
        ngrams = group_hashes(keys)
        totals = ngrams.totals(counts)
        is_owner = np.zeros(len(keys), bool)
        is_owner[ngrams.first] = True
        return [
            totals,
            ngrams.totals(successor_counts),
            is_owner & (totals > 0) & (keys != _START),
        ]

    return corpus.ask(count_in_block, count_in_corpus, *higher_order_counts, width=3)


def _estimate_smoothing(ngram_counts: Sequence[BlockResponses]) -> _Smoothing:
    def count_tokens_and_vocab(
        counts: np.ndarray, _: np.ndarray, is_owner: np.ndarray
    ) -> tuple[int, int]:
        return counts @ is_owner, is_owner.sum()

    def count_rare_ngrams(
        counts: np.ndarray, _: np.ndarray, is_owner: np.ndarray
    ) -> tuple[int, int]:
        return (counts == 1) @ is_owner, (counts == 2) @ is_owner

    # Adding one to both n1 and n2 keeps the discount strictly between 0 and 1, even for a tiny corpus.
    count_of_counts = [
        responses.totals(count_rare_ngrams, 2) for responses in ngram_counts[1:]
    ]
    return _Smoothing(
        *ngram_counts[0].totals(count_tokens_and_vocab, 2),
        [(n1 + 1) / (n1 + 2 * n2 + 3) for n1, n2 in count_of_counts]
    )


def _arc_keys(states: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
    """Return a unique, evenly distributed key for each (state, token) pair."""
    return (states.astype(np.uint64) << 32 | token_ids.astype(np.uint64)) * GOLDEN


def _build_automaton(
    ngrams: Sequence[Groups], statistics: Sequence[Columns], smoothing: _Smoothing
) -> _Automaton:
    """Build the part of the model one block needs. The root has an arc per token, with self-loops for unseen ones."""
    token_ids = ngrams[0].inverse
    counts = statistics[0][0]
    probabilities = smoothing.unigram(counts)
    states = np.where(counts > 0, np.cumsum(counts > 0, dtype=np.int32), _ROOT_STATE)
    backoff_states = np.full(len(states), _ROOT_STATE, np.int32)
    arcs = [
        (
            _arc_keys(backoff_states, np.arange(len(states))),
            states,
            np.log10(probabilities),
        )
    ]
    failure_arcs = [(np.array([_ROOT_STATE], np.int32), np.zeros(1))]

    for level, discount in enumerate(smoothing.discounts, 1):
        (history_counts, successor_counts, _), (counts, _, _) = statistics[
            level - 1 : level + 1
        ]
        backoff_weights = np.divide(
            discount * successor_counts,
            history_counts,
            out=np.ones(len(states)),
            where=successor_counts > 0,
        )
        failure_arcs.append(
            (
                backoff_states[history_counts > 0],
                np.log10(backoff_weights[history_counts > 0]),
            )
        )

        ends, seen = ngrams[level].first, counts > 0
        histories = ngrams[level - 1].inverse[ends - 1]
        suffixes = ngrams[level - 1].inverse[ends]
        discounted = (
            np.maximum(counts - discount, 0) / np.maximum(history_counts, 1)[histories]
        )
        probabilities = (
            discounted + backoff_weights[histories] * probabilities[suffixes]
        )
        sources = states[histories]
        backoff_states = states[suffixes]
        is_history = seen & (level < len(smoothing.discounts))
        states = np.where(
            is_history, states.max() + np.cumsum(seen, dtype=np.int32), backoff_states
        )
        arc_ngrams = np.flatnonzero(seen & (ngrams[level].keys != _START))
        arcs.append(
            (
                _arc_keys(sources[arc_ngrams], token_ids[ends[arc_ngrams]]),
                states[arc_ngrams],
                np.log10(probabilities[arc_ngrams]),
            )
        )

    keys, targets, weights = map(np.concatenate, zip(*arcs))
    order = argsort_hashes(keys)
    start = states[ngrams[-1].inverse[0]]
    return _Automaton(
        keys[order],
        targets[order],
        weights[order],
        *map(np.concatenate, zip(*failure_arcs)),
        start
    )


def _traverse(
    automaton: _Automaton,
    token_ids: np.ndarray,
    is_start: np.ndarray,
    history_length: int,
) -> np.ndarray:
    """Run the automaton over the tokens and return each token's log10 probability.

    The stream is split into vectorized lanes that advance in lockstep. A state depends only on the last
    ``history_length`` tokens, so each lane starts that many tokens early to reach the right state for its first token.
    """
    log_probs = np.zeros(len(token_ids))
    lane_starts = np.arange(0, len(token_ids), _LANE_TOKENS)
    states = np.full(len(lane_starts), _ROOT_STATE, np.int32)
    for step in range(-history_length, _LANE_TOKENS):
        positions = lane_starts + step
        pending = np.flatnonzero((positions >= 0) & (positions < len(token_ids)))
        reset_mask = is_start[positions[pending]]
        states[pending[reset_mask]] = automaton.start
        active = pending = pending[~reset_mask]
        step_log_probs = np.zeros(len(lane_starts))
        while len(pending):
            keys = _arc_keys(states[pending], token_ids[positions[pending]])
            order = argsort_hashes(keys)
            keys, pending = keys[order], pending[order]
            arcs = np.searchsorted(automaton.arc_keys[:-1], keys)
            found = automaton.arc_keys[arcs] == keys
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            step_log_probs[matched] += automaton.arc_weights[arcs]
            states[matched] = automaton.arc_targets[arcs]
            step_log_probs[pending] += automaton.failure_weights[states[pending]]
            states[pending] = automaton.failure_targets[states[pending]]
        if step >= 0:
            log_probs[positions[active]] = step_log_probs[active]
    return log_probs
