"""Brute-force reference implementations of the operators."""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(
    text: str | None, lower: bool = False, pattern: str = r"[^\x20\x09-\x0D]+"
) -> tuple[str, ...]:
    return tuple(re.findall(pattern, (text or "").translate(_LOWER if lower else {})))


def sliding_windows(items: Sequence, width: int) -> list[Sequence]:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def mark_repeated_windows(
    sequences: Sequence[Sequence], width: int
) -> list[list[bool]]:
    """Return a mask per sequence that flags the elements covered by a window occurring more than once."""
    counts = Counter(
        window for items in sequences for window in sliding_windows(items, width)
    )
    masks = [[False] * len(items) for items in sequences]
    for items, mask in zip(sequences, masks):
        for start, window in enumerate(sliding_windows(items, width)):
            if counts[window] > 1:
                mask[start : start + width] = [True] * width
    return masks


def mask_to_spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run)
        for is_masked, run in groupby(range(len(mask)), mask.__getitem__)
        if is_masked
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def drop_masked(items: Sequence, mask: Sequence[bool]) -> list:
    return [item for item, is_masked in zip(items, mask) if not is_masked]


class NgramModel:
    """Reference n-gram model that follows the recursive definition of interpolated absolute discounting."""

    def __init__(self, texts: Sequence[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for *history, word in self.events(text):
                for start in range(order):
                    self.followers[tuple(history[start:])][word] += 1
        self.counts = self.followers[()]
        self.total = self.counts.total()
        count_freqs = Counter(
            (len(history), n)
            for history, counts in self.followers.items()
            for n in counts.values()
        )
        self.discounts = [
            (count_freqs[n, 1] + 1) / (count_freqs[n, 1] + 2 * count_freqs[n, 2] + 3)
            for n in range(order)
        ]
        self.totals = {
            history: counts.total() for history, counts in self.followers.items()
        }

    def events(self, text: str | None) -> list[Sequence]:
        return sliding_windows(
            (" start",) * (self.order - 1) + split_words(text, lower=True) + (" end",),
            self.order,
        )

    def probability(self, history: tuple, word: str) -> float:
        if not history:
            return (self.counts[word] + 0.5) / (
                self.total + 0.5 * (len(self.counts) + 1)
            )
        backoff_prob = self.probability(history[1:], word)
        if history not in self.totals:
            return backoff_prob
        counts = self.followers[history]
        discount = self.discounts[len(history)]
        return (
            max(counts[word] - discount, 0) + discount * len(counts) * backoff_prob
        ) / self.totals[history]

    def scores(self, text: str | None) -> tuple[int, int, int, float, float]:
        ngrams = self.events(text)
        return (
            len(ngrams),
            sum(ngram[-1] in self.counts for ngram in ngrams),
            self.total,
            sum(math.log10(self.probability((), ngram[-1])) for ngram in ngrams),
            sum(
                math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
            ),
        )


def make_shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words(text, lower=True)
    return frozenset(sliding_windows(words, min(width, len(words))) if words else ())


def cluster_by_similarity(
    sets: Sequence[frozenset], threshold_pct: int = 75
) -> list[int]:
    """Return each set's connected component label, linking pairs whose Jaccard similarity meets the threshold."""
    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if labels[i] != labels[j] and 100 * min(
            len(left), len(right)
        ) >= threshold_pct * max(len(left), len(right)):
            overlap = len(left & right)
            if overlap and 100 * overlap >= threshold_pct * (
                len(left) + len(right) - overlap
            ):
                old_label, new_label = labels[j], labels[i]
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    return labels
