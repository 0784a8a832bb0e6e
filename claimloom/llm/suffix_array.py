"""Suffix array construction for one shard using SA-IS (Nong, Zhang and Chan, 2009), and its permuted LCP array."""

import numpy as np

from claimloom.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    run_bounds,
    segment_sums,
)

_PENDING = -1
_SHORT_RUN_LENGTH = 48


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. Symbols must be small non-negative integers."""
    return _sort_suffixes(np.append(symbols.astype(np.int32) + 1, np.int32(0)))[1:]


def compute_permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, the longest common prefix (LCP) length of each suffix and its sorted predecessor.

    Each value is the previous value minus one, unless the bytes preceding the two suffixes differ. Only those
    irreducible values need a direct comparison (Kärkkäinen, Manzini and Puglisi, 2009), done in doubling strides.
    """
    size = len(data)
    terminated = np.append(data.astype(np.int16), np.int16(-1))
    previous = np.empty(size, np.int32)
    previous[suffixes] = np.append(size, suffixes)[:-1]
    positions = np.flatnonzero(
        (np.roll(terminated, 1)[:-1] != terminated[previous - 1]) | (previous == size)
    ).astype(np.int32)
    match_ends = np.zeros(size, np.int32)
    left = positions
    right = previous[positions]
    stride = 1
    while len(positions):
        steps = np.arange(stride, dtype=np.int32)
        differs = terminated.take(
            left[:, None] + steps, mode="clip"
        ) != terminated.take(right[:, None] + steps, mode="clip")
        done = differs.any(axis=1)
        match_ends[positions[done]] = left[done] + differs[done].argmax(axis=1)
        positions = positions[~done]
        left = left[~done] + stride
        right = right[~done] + stride
        stride = max(1, min(2 * stride, size // (len(positions) + 1)))
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique zero sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms).astype(np.int32)
    buckets = _Buckets(text, is_s_type)

    partially_sorted = buckets.induce(lms_starts[_stable_argsort(text[lms_starts])])
    order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        partially_sorted[is_lms[partially_sorted]]
    ]
    ranks = np.empty(len(lms_starts), np.int32)
    ranks[order] = _name_substrings(
        text, lms_starts[order], np.diff(lms_starts, append=lms_starts[-1])[order] + 1
    )
    if ranks.max() + 1 < len(lms_starts):
        order = _sort_suffixes(ranks)
    return buckets.induce(lms_starts[order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (those smaller than the next suffix). The last suffix is S-type."""
    runs = run_bounds(text)
    symbols = text[runs[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(runs))


def _name_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks to sorted substrings."""
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    positions = concat_ranges(starts[same_length], lengths[same_length])
    differs = (
        text[positions]
        != text[
            positions
            + np.repeat(
                starts[same_length + 1] - starts[same_length], lengths[same_length]
            )
        ]
    )
    is_new = np.ones(len(starts), bool)
    is_new[same_length + 1] = (
        segment_sums(differs, lengths_to_bounds(lengths[same_length])) > 0
    )
    return np.cumsum(is_new, dtype=np.int32) - 1


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    return (
        np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols))) & 0xFFFFFFFF
    )


class _Buckets:
    """Suffix array slots bucketed by first symbol. Within a bucket, L-type suffixes precede S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        self.text = text
        sizes = np.bincount(2 * text + is_s_type, minlength=2 * text.max() + 2)
        self.bounds = lengths_to_bounds(sizes)[::2]
        self.smaller_slots = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        # The symbol preceding each suffix if that position has the type being induced (L or S), otherwise zero.
        self.before_larger = np.append(np.int32(0), text[:-1] * ~is_s_type[:-1])
        self.before_smaller = np.append(np.int32(0), text[:-1] * is_s_type[:-1])

    def induce(self, lms_starts: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the order of the leftmost S-type (LMS) suffixes."""
        slots = np.where(self.smaller_slots, np.int32(0), np.int32(_PENDING))
        symbols = self.text[lms_starts]
        runs = run_bounds(symbols)
        slots[
            concat_ranges(
                self.bounds[symbols[runs[:-1]] + 1] - np.diff(runs), np.diff(runs)
            )
        ] = lms_starts
        _induce_sort(slots, self.before_larger, self.bounds[:-1].copy())

        reversed_slots = np.where(self.smaller_slots, np.int32(_PENDING), slots)[
            ::-1
        ].copy()
        reversed_slots[-1] = slots[0]
        _induce_sort(reversed_slots, self.before_smaller, len(slots) - self.bounds[1:])
        return reversed_slots[::-1]


def _induce_sort(
    slots: np.ndarray, prev_symbols: np.ndarray, heads: np.ndarray
) -> None:
    """Scan ``slots`` once, inserting suffix ``i - 1`` at the head of its bucket for each suffix ``i``.

    Slots before the next pending slot are independent, so they are processed as one vectorized batch. For short
    batches, as in runs of a single symbol, a scalar loop is faster and keeps the scan linear.
    """
    slot_view = memoryview(slots)
    prev_symbol_view = memoryview(prev_symbols)
    head_view = memoryview(heads)
    indices = np.arange(len(slots))
    position, lookahead = 0, 1024
    while position < len(slots):
        batch = slots[position : position + lookahead]
        num_ready = int((batch == _PENDING).argmax()) or len(batch)
        lookahead = 1024 + 2 * num_ready
        if num_ready < _SHORT_RUN_LENGTH:
            for suffix in slot_view[position : position + _SHORT_RUN_LENGTH]:
                if symbol := prev_symbol_view[suffix]:
                    slot_view[head_view[symbol]] = suffix - 1
                    head_view[symbol] += 1
            position += _SHORT_RUN_LENGTH
            continue
        symbols = prev_symbols.take(batch[:num_ready])
        active = symbols.nonzero()[0]
        symbols = symbols[active]
        order = (
            symbols.astype(np.uint16).argsort(kind="stable")
            if len(heads) <= 2**16
            else _stable_argsort(symbols)
        )
        symbols = symbols[order]
        runs = run_bounds(symbols)
        run_starts = runs[:-1]
        sizes = runs[1:] - runs[:-1]
        buckets = symbols[run_starts]
        next_free = heads.take(buckets)
        slots[(next_free - run_starts).repeat(sizes) + indices[: len(order)]] = (
            batch[active[order]] - 1
        )
        heads.put(buckets, next_free + sizes)
        position += num_ready
