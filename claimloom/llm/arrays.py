"""Whole-array steps that the operators share inside their tasks: words, hashes, groups and intervals."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers: the golden-ratio increment and the two finalizer constants of SplitMix64.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_BASE = 0xBF58476D1CE4E5B9
SECOND_BASE = 0x94D049BB133111EB


class TextBuffer(NamedTuple):
    """The UTF-8 bytes of many texts, end to end. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


class Spans(NamedTuple):
    """Half-open intervals in ascending order. Those numbered ``bounds[i]:bounds[i + 1]`` lie in text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Groups(NamedTuple):
    """The distinct ``keys`` of an array in ascending order, where each ``first`` stands, and how often it occurs.

    ``inverse`` gives the group of each element.
    """

    keys: np.ndarray
    first: np.ndarray
    counts: np.ndarray
    inverse: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each element, the sum of ``values`` over its group."""
        return np.bincount(self.inverse, values, len(self.keys)).astype(np.int64)[
            self.inverse
        ]


def texts_from_arrow(column: pa.Array | pa.ChunkedArray) -> TextBuffer:
    """The bytes of an Arrow column of strings, null as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_binary_column(texts: TextBuffer) -> pa.Array:
    """The texts as an Arrow column of bytes."""
    buffers = [
        None,
        pa.py_buffer(texts.bounds.astype(np.int32)),
        pa.py_buffer(texts.data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(texts.bounds) - 1, buffers)


def to_list_column(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """An Arrow column whose row ``i`` lists ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the piece that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the whole numbers in each piece."""
    return np.diff(lengths_to_bounds(values)[bounds])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The stable sorting order of 64-bit hashes."""
    # Sorting values is several times faster than sorting indices, so the index rides in the low bits. The second
    # sort repairs the few places where those bits mattered, and takes linear time on such input.
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64)) & low
    ).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def group_hashes(hashes: np.ndarray) -> Groups:
    """Group equal 64-bit hashes."""
    hashes = hashes.view(np.uint64)
    order = argsort_hashes(hashes)
    ascending = hashes[order]
    bounds = run_bounds(ascending)
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = segment_ids(bounds)
    return Groups(ascending[bounds[:-1]], order[bounds[:-1]], np.diff(bounds), inverse)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * FIRST_BASE
    values = (values ^ values >> 27) * SECOND_BASE
    return values ^ values >> 31


def lower_ascii(texts: TextBuffer) -> TextBuffer:
    """The texts with A to Z in lower case and all else unchanged."""
    return TextBuffer(
        texts.data | (texts.data - ord("A") < 26).view(np.uint8) << 5, texts.bounds
    )


def split_words(texts: TextBuffer) -> Spans:
    """The runs of bytes between ASCII white space."""
    solid = (texts.data != ord(" ")) & (texts.data - ord("\t") > ord("\r") - ord("\t"))
    inside = np.zeros(len(solid) + 1, bool)
    inside[1:-1] = solid[:-1] & solid[1:]
    inside[texts.bounds] = False
    starts = np.flatnonzero(solid & ~inside[:-1])
    return Spans(
        starts,
        np.flatnonzero(solid & ~inside[1:]) + 1,
        np.searchsorted(starts, texts.bounds),
    )


def read_packed_integers(data: np.ndarray, width: int) -> np.ndarray:
    """The little-endian integer of ``width`` bytes that starts at each byte and at the end, padded with zeros."""
    return np.ndarray(
        len(data) + 1,
        f"<u{width}",
        np.concatenate((data, np.zeros(width, np.uint8))),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each interval. No interval may be empty."""
    counts = (ends - starts + 7) >> 3
    places = np.repeat(starts, counts) + 8 * concat_ranges(0, counts)
    left = (np.repeat(ends, counts) - places).view(np.uint64)
    chunks = read_packed_integers(data, 8)[places] << 64 - 8 * np.minimum(left, 8)
    return np.add.reduceat(
        mix64(chunks + left * GOLDEN), lengths_to_bounds(counts)[:-1]
    )


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Every place from which ``width`` elements lie within one piece."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def rolling_hashes(
    values: np.ndarray,
    starts: np.ndarray,
    width: np.ndarray | int,
    base: int = FIRST_BASE,
) -> np.ndarray:
    """Rabin-Karp hashes of windows: the polynomial of a window's values at ``base``, modulo 2**64.

    Each is a difference of two running sums, so its cost does not depend on the width.
    """
    running = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), base, np.uint64)), out=running[1:]
    )
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 2**64), np.uint64))
    return (running[starts + width] - running[starts]) * inverse_powers[starts]


def merge_spans(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> Spans:
    """The maximal intervals that the given ones cover. Intervals that touch merge, but never across ``bounds``."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(starts) + 1, bool)
    breaks[1:-1] = starts[1:] > reach[:-1]
    breaks[np.searchsorted(starts, bounds)] = True
    merged = starts[breaks[:-1]]
    return Spans(merged, reach[breaks[1:]], np.searchsorted(merged, bounds))


def to_span_column(spans: Spans, origins: np.ndarray) -> pa.Array:
    """Each text's intervals as a list of ``(start, end)``, counted from that text's origin."""
    shift = origins[segment_ids(spans.bounds)]
    pairs = pa.StructArray.from_arrays(
        [spans.starts - shift, spans.ends - shift], ["start", "end"]
    )
    return to_list_column(pairs, spans.bounds)


def remove_spans(texts: TextBuffer, spans: Spans) -> TextBuffer:
    """The texts without the bytes of disjoint intervals."""
    edges = np.concatenate(
        ([0], np.column_stack((spans.starts, spans.ends)).ravel(), [len(texts.data)])
    )
    kept = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    return TextBuffer(
        texts.data[kept],
        texts.bounds - lengths_to_bounds(spans.ends - spans.starts)[spans.bounds],
    )
