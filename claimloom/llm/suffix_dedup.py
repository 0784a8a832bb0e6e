"""Exact substring deduplication using suffix arrays over shards of the corpus.

A suffix array covers only one shard, so the corpus is partitioned by content. A *window* is a substring of the minimum
match length. Its *anchor* is a substring of half that length, determined only by the window's bytes, so identical
windows have identical anchors. Each window is routed to its anchor's shard, which is derived from the position of the
anchor's first occurrence. Adjacent windows usually share a shard and are shuffled as one segment. A window whose anchor
is unique in the corpus cannot have a duplicate and is skipped.

A frequent anchor would skew its shard. Its windows are rekeyed by their own hashes instead and routed in groups of a
few blocks, since a window only needs to be co-located with one of its duplicates.

Hashes are used only for routing. Every removal is based on an exact byte match between adjacent suffix array
entries.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimloom.llm.arrays import (
    FIRST_BASE,
    GOLDEN,
    SECOND_BASE,
    Groups,
    Spans,
    TextBuffer,
    to_binary_column,
    group_hashes,
    argsort_hashes,
    hash_spans,
    read_packed_integers,
    merge_spans,
    mix64,
    concat_ranges,
    rolling_hashes,
    run_bounds,
    to_span_column,
    segment_sums,
    texts_from_arrow,
    window_starts,
    remove_spans,
)
from claimloom.llm.blocks import Block, BlockedCorpus, BlockResponses
from claimloom.llm.frames import SPANS_TYPE, settle
from claimloom.llm.parcels import MESSAGE_SCHEMA, Columns, build_direct_messages
from claimloom.llm.suffix_array import compute_permuted_lcp, build_suffix_array

_SEGMENTS_SCHEMA = "shard bigint, block bigint, starts array<bigint>, content binary"
_UNIQUE, _CROWDED, _FIRST_SHARD = 0, 1, 2
_BUCKET_BYTES = 8192
_BLOCKS_PER_GROUP = 2
_STEP = 2**16


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows: each run's start offset and window count, and the runs grouped by key."""

    starts: np.ndarray
    sizes: np.ndarray
    keys: Groups


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, text: str = "text", crowd: int = 64
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in the input.

    Texts are compared as UTF-8 and matches never cross document boundaries. All occurrences are removed, including
    overlapping ones and those within one document, and identical rows count as duplicates. Null, empty and short texts
    have nothing removed. IDs are ignored. ``crowd`` is the skew threshold: the maximum number of occurrences of an
    anchor routed to one shard. It does not affect the result.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal half-open intervals of byte offsets), ``kept_bytes``
    and ``kept_text``. A span can split a multi-byte character; ``kept_text`` omits such partial characters.
    """
    if not 1 <= min_bytes <= _STEP // 2:
        raise ValueError(f"min_bytes must lie between 1 and {_STEP // 2}")
    corpus = BlockedCorpus(docs, text)
    num_shards = corpus.group_count(blocks_per_group=0.5)

    def build_requests(block: Block, runs: _WindowRuns) -> tuple[np.ndarray, Columns]:
        region = (runs.starts[runs.keys.first] // _BUCKET_BYTES).view(np.uint64)
        shard_ids = mix64(region * GOLDEN + block.number) % num_shards + _FIRST_SHARD
        return runs.keys.keys, [runs.keys.keys, runs.keys.counts, shard_ids]

    def build_anchor_requests(block: Block) -> tuple[np.ndarray, Columns]:
        return build_requests(block, _group_windows_by_anchor(block.texts, min_bytes))

    def assign_anchor_shards(
        keys: np.ndarray, counts: np.ndarray, shard_ids: np.ndarray
    ) -> Columns:
        anchors = group_hashes(keys)
        totals = anchors.totals(counts)
        return [
            np.select(
                [totals == 1, totals > crowd],
                [_UNIQUE, _CROWDED],
                shard_ids[anchors.first][anchors.inverse],
            )
        ]

    def build_window_requests(
        block: Block, anchor_shards: Columns
    ) -> tuple[np.ndarray, Columns]:
        runs = _group_windows_by_anchor(block.texts, min_bytes)
        return build_requests(
            block, _rekey_skewed_windows(block.texts, runs, anchor_shards[0], min_bytes)
        )

    def emit_segments(
        block: Block, anchor_shards: Columns, window_shards: Columns
    ) -> pa.Table:
        runs = _group_windows_by_anchor(block.texts, min_bytes)
        windows = _rekey_skewed_windows(block.texts, runs, anchor_shards[0], min_bytes)
        return pa.concat_tables(
            [
                _build_shard_segments(block, runs, anchor_shards[0], min_bytes),
                _build_shard_segments(block, windows, window_shards[0], min_bytes),
            ]
        )

    def find_duplicates(segments: pa.Table) -> pa.Table:
        return _search_shard(segments, min_bytes)

    anchor_routes = corpus.ask(
        build_anchor_requests,
        assign_anchor_shards,
        width=1,
        blocks_per_bucket=max(0.25, min_bytes / 25),
    )
    window_routes = corpus.ask(
        build_window_requests,
        _assign_block_groups,
        anchor_routes,
        width=1,
        blocks_per_bucket=0.5,
    )
    duplicates = (
        corpus.map(emit_segments, _SEGMENTS_SCHEMA, anchor_routes, window_routes)
        .groupBy("shard")
        .applyInArrow(find_duplicates, MESSAGE_SCHEMA)
    )
    result_schema = f"n_bytes bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_bytes binary, kept_text string"
    return corpus.annotate(
        _remove_duplicate_spans,
        result_schema,
        BlockResponses(settle(duplicates), width=2),
    )


def _group_windows_by_anchor(texts: TextBuffer, length: int) -> _WindowRuns:
    """Group all windows into runs that share the same anchor occurrence."""
    anchor_bytes = (length + 1) // 2
    changes, anchors = _find_anchor_changes(texts.data, length, anchor_bytes)
    doc_starts = texts.bounds[:-1]
    start_limits = np.maximum(texts.bounds[1:] - length + 1, texts.bounds[:-1])
    edges = np.sort(np.concatenate((changes, doc_starts, start_limits)))
    starts, sizes = edges[:-1], np.diff(edges)
    is_valid = (sizes > 0) & (
        starts < start_limits[np.searchsorted(doc_starts, starts, "right") - 1]
    )
    starts, sizes = starts[is_valid], sizes[is_valid]
    anchor_starts = anchors[np.searchsorted(changes, starts, "right") - 1]
    return _WindowRuns(
        starts,
        sizes,
        group_hashes(
            hash_spans(texts.data, anchor_starts, anchor_starts + anchor_bytes)
        ),
    )


def _find_anchor_changes(
    data: np.ndarray, length: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes, and the start offset of each new anchor.

    The anchor is the window's minimizer: the leftmost substring whose leading bytes have the lowest hash. The hash and
    offset are packed into 32 bits, so one sliding minimum over a cache-sized chunk finds both.
    """
    num_candidates = length - anchor_bytes + 1
    width = 4 if anchor_bytes >= 4 else 1
    second_offset = min(4, anchor_bytes - width)
    integers = read_packed_integers(data, width)
    num_windows = len(data) - length + 1
    changes = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    for start in range(0, num_windows, _STEP - num_candidates + 1):
        end = min(start + _STEP, num_windows + num_candidates - 1)
        leading = integers[start : end + second_offset].astype(np.uint32) * (
            FIRST_BASE % 2**32
        )
        hashes = (leading[: end - start] >> 15 ^ leading[second_offset:]) * (
            SECOND_BASE % 2**32
        )
        minima = hashes >> 16 << 16 | np.arange(end - start, dtype=np.uint32)
        covered = 1
        while covered < num_candidates:
            shift = min(covered, num_candidates - covered)
            minima = np.minimum(minima[:-shift], minima[shift:])
            covered = covered + shift
        run_starts = run_bounds(minima)[:-1]
        changes.append(start + run_starts)
        anchors.append(start + (minima[run_starts] % _STEP).astype(np.int64))
    changes = np.concatenate(changes)
    anchors = np.concatenate(anchors)
    run_starts = run_bounds(anchors)[:-1]
    return changes[run_starts], anchors[run_starts]


def _rekey_skewed_windows(
    texts: TextBuffer, runs: _WindowRuns, shard_ids: np.ndarray, length: int
) -> _WindowRuns:
    """Return each window of a skewed anchor as its own run, keyed by the hash of the full window."""
    is_skewed = shard_ids[runs.keys.inverse] == _CROWDED
    starts = runs.starts[is_skewed]
    sizes = runs.sizes[is_skewed]
    covered = merge_spans(starts, starts + sizes + length - 1, texts.bounds)
    positions = concat_ranges(covered.starts, covered.ends - covered.starts)
    values = mix64(np.arange(1, 257, dtype=np.uint64))[texts.data[positions]]
    hashes = rolling_hashes(
        values, concat_ranges(np.searchsorted(positions, starts), sizes), length
    )
    return _WindowRuns(
        concat_ranges(starts, sizes),
        np.ones(len(hashes), np.int8),
        group_hashes(hashes),
    )


def _assign_block_groups(
    keys: np.ndarray, counts: np.ndarray, shard_ids: np.ndarray
) -> Columns:
    """Split the blocks containing each window into small groups and assign a shard to each group.

    Every group has at least two blocks, unless the window occurs in only one block.
    """
    order = argsort_hashes(keys.view(np.uint64))
    bounds = run_bounds(keys[order])
    block_counts = np.diff(bounds)
    last_group = np.maximum(block_counts // _BLOCKS_PER_GROUP - 1, 0)
    group_ids = np.minimum(
        concat_ranges(0, block_counts) // _BLOCKS_PER_GROUP,
        np.repeat(last_group, block_counts),
    )
    group_leaders = order[
        np.repeat(bounds[:-1], block_counts) + group_ids * _BLOCKS_PER_GROUP
    ]
    assignments = np.empty_like(shard_ids)
    assignments[order] = np.where(
        np.repeat(block_counts == 1, block_counts) & (counts[order] == 1),
        _UNIQUE,
        shard_ids[group_leaders],
    )
    return [assignments]


def _build_shard_segments(
    block: Block, runs: _WindowRuns, shard_ids: np.ndarray, length: int
) -> pa.Table:
    """Build this block's segments for each shard. Identical segments are emitted once, with all their start offsets."""
    shard_ids = shard_ids[runs.keys.inverse]
    is_routed = shard_ids >= _FIRST_SHARD
    starts = runs.starts[is_routed]
    ends = (runs.starts + runs.sizes)[is_routed]
    shard_ids = shard_ids[is_routed]
    breaks = np.ones(len(starts) + 1, bool)
    breaks[1:-1] = (starts[1:] != ends[:-1]) | (shard_ids[1:] != shard_ids[:-1])
    starts_by_segment: dict[tuple[int, bytes], list[int]] = {}
    for shard_id, run_start, run_end in zip(
        shard_ids[breaks[:-1]].tolist(), starts[breaks[:-1]], ends[breaks[1:]]
    ):
        for start in range(run_start, run_end, _BUCKET_BYTES):
            content = block.texts.data[
                start : min(start + _BUCKET_BYTES, run_end) + length - 1
            ].tobytes()
            starts_by_segment.setdefault((shard_id, content), []).append(start)
    return pa.table(
        {
            "shard": pa.array(
                [shard_id for shard_id, _ in starts_by_segment], pa.int64()
            ),
            "block": pa.array([block.number] * len(starts_by_segment), pa.int64()),
            "starts": pa.array(list(starts_by_segment.values()), pa.list_(pa.int64())),
            "content": pa.array(
                [content for _, content in starts_by_segment], pa.binary()
            ),
        }
    )


def _search_shard(segments: pa.Table, length: int) -> pa.Table:
    """Find duplicate byte spans within one shard and return them as messages to their source blocks."""
    segments = segments.sort_by("block")
    encoded = segments["content"].combine_chunks().dictionary_encode()
    starts = segments["starts"].combine_chunks()
    rows = starts.value_parent_indices().to_numpy()
    content_ids = encoded.indices.to_numpy()[rows]
    shard = texts_from_arrow(encoded.dictionary)

    duplicate_starts = _find_repeated_windows(shard, np.bincount(content_ids), length)
    duplicate_spans = merge_spans(
        duplicate_starts, duplicate_starts + length, shard.bounds
    )

    counts = np.diff(duplicate_spans.bounds)[content_ids]
    span_indices = concat_ranges(duplicate_spans.bounds[content_ids], counts)
    shift = np.repeat(starts.flatten().to_numpy() - shard.bounds[content_ids], counts)
    blocks = np.repeat(segments["block"].to_numpy()[rows], counts)
    block_spans = [
        duplicate_spans.starts[span_indices] + shift,
        duplicate_spans.ends[span_indices] + shift,
    ]
    return build_direct_messages(blocks, segments["shard"][0].as_py(), block_spans)


def _find_repeated_windows(
    shard: TextBuffer, counts: np.ndarray, length: int
) -> np.ndarray:
    """Return the start offsets of duplicate windows, given that segment ``i`` occurs ``counts[i]`` times.

    Suffixes that begin with the same window are adjacent in the suffix array. Suffixes too close to the end of their
    segment to contain a full window get zero weight.
    """
    suffixes = build_suffix_array(shard.data)
    is_group_start = (compute_permuted_lcp(shard.data, suffixes) < length)[suffixes]
    weights = np.zeros(len(suffixes), np.uint8)
    weights[window_starts(shard.bounds, length)] = np.repeat(
        np.minimum(counts, 2), np.diff(shard.bounds) - length + 1
    )
    weights = weights[suffixes]
    group_bounds = np.append(np.flatnonzero(is_group_start), len(suffixes))
    is_duplicate = np.repeat(
        segment_sums(weights, group_bounds) > 1, np.diff(group_bounds)
    ) & (weights > 0)
    return np.sort(suffixes[is_duplicate]).astype(np.int64)


def _remove_duplicate_spans(block: Block, duplicate_spans: Columns) -> list:
    texts = block.texts
    removed = merge_spans(*duplicate_spans, texts.bounds)
    return [
        np.diff(texts.bounds),
        segment_sums(removed.ends - removed.starts, removed.bounds),
        to_span_column(removed, texts.bounds),
        to_binary_column(remove_spans(texts, removed)),
        to_binary_column(
            remove_spans(texts, _align_to_utf8_boundaries(texts, removed))
        ).view(pa.string()),
    ]


def _align_to_utf8_boundaries(texts: TextBuffer, spans: Spans) -> Spans:
    """Expand spans to UTF-8 character boundaries."""
    is_continuation = np.append(texts.data >> 6 == 0b10, False)
    is_continuation[texts.bounds] = False
    starts, ends = spans.starts, spans.ends
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return merge_spans(starts, ends, texts.bounds)
