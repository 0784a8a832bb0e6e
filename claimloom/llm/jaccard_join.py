"""Exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (2018).

With each set's shingles sorted by ascending frequency, two similar sets must share two shingles in their prefixes.
Small sets enumerate all two-shingle subsets of their prefix and are joined on those subsets. Large sets scan the
inverted list of each shingle in their prefix. Enumeration is quadratic in the set size and scanning is linear in the
list lengths; the boundary between small and large is chosen to minimize the total cost.

A *signature* is a subset or an indexed shingle. To avoid an all-pairs comparison, sets that share a signature are first
compared with a single pivot, which connects a cluster of near-duplicates in linear time. Only sets that remain in
different components are then compared pairwise, since no other edge could change the components.
"""

from fractions import Fraction
from hashlib import blake2b
from itertools import accumulate, count
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_sort, col, expr, lit, struct

from claimloom.functions.aggregates import named_exprs
from claimloom.functions.text import quoted
from claimloom.llm.arrays import (
    TextBuffer,
    lengths_to_bounds,
    group_hashes,
    hash_spans,
    to_list_column,
    lower_ascii,
    segment_ids,
    concat_ranges,
    rolling_hashes,
    run_bounds,
    split_words,
    segment_sums,
)
from claimloom.llm.blocks import Block, BlockedCorpus, BlockResponses
from claimloom.llm.frames import settle
from claimloom.llm.parcels import MESSAGE_SCHEMA, Columns, build_direct_messages
from claimloom.operators.components import connected_components, relabel
from claimloom.operators.lookup import lookup_join, make_lookup, salted_join

_SETS_SCHEMA = "node bigint, id bigint, digest binary, size bigint, shared array<bigint>, spare int, scan_cost bigint"
_ENTRY_COLUMNS = ("node", "component", "size", "rest", "leads")
_ROW_BITS = 20
_PAIRS_PER_ENTRY = 8

# Shuffling and sorting one entry costs about as much as scanning this many inverted-list entries.
_ENTRY_COST = 100


class SimilarityJoinResult(NamedTuple):
    """Similar ``pairs (a, b, similarity)`` of distinct shingle sets, each identified by its smallest document key.

    ``copies`` maps every document whose set occurs more than once to that ``representative`` key.
    """

    pairs: DataFrame
    copies: DataFrame


def group_similar(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle: int = 5,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``, and label the components.

    Text is split on ASCII whitespace, with A to Z lowercased. A text of fewer than ``shingle`` words forms a single
    shingle. Null or blank texts have no shingles and never match. Shingles are compared by 64-bit hash. Each row is a
    separate document, so duplicate rows match, but sharing the integer ``key`` alone does not make a match.

    Adds ``n_shingles``, ``component_id`` (the smallest key in the component; null if all keys are null),
    ``component_size`` and ``is_representative``, which is true for one row per component, with that smallest key.
    """
    min_similarity = _to_fraction(threshold)

    def label_block(block: Block, membership: Columns) -> list:
        row_indices, *component_cols = membership
        keys = block.rows["id"]
        ones = np.ones(len(block.rows), np.int64)
        labels = np.stack(
            [keys.fill_null(0).to_numpy(), keys.is_null().to_numpy(), ones, ones]
        )
        labels[:, row_indices] = component_cols
        ids, is_null, sizes, is_representative = labels
        return [
            np.diff(_build_shingle_sets(block.texts, shingle)[2]),
            pa.array(ids, mask=is_null > 0),
            sizes,
            is_representative > 0,
        ]

    corpus = BlockedCorpus(docs, text, id=col(quoted(key)).cast("bigint"))
    doc_digests, sets = _build_distinct_sets(corpus, shingle, min_similarity)
    members = lookup_join(
        doc_digests,
        make_lookup(_find_connected_components(sets, min_similarity), ["digest"]),
    )
    result_ddl = "n_shingles bigint, component_id bigint, component_size bigint, is_representative boolean"
    return corpus.annotate(
        label_block, result_ddl, _build_membership_responses(members)
    )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle: int = 5,
    text: str = "text",
    key: str = "doc_id",
) -> SimilarityJoinResult:
    """Return all pairs that match under :func:`group_similar`, after deduplicating documents by shingle set.

    The number of pairs is quadratic in the size of a near-duplicate cluster, so it can far exceed the corpus size.
    """
    min_similarity = _to_fraction(threshold)
    doc_digests, sets = _build_distinct_sets(
        BlockedCorpus(docs, text, id=col(quoted(key)).cast("bigint")),
        shingle,
        min_similarity,
    )
    edges = _verified(
        _generate_unresolved_pairs(
            _generate_signatures(sets, min_similarity, choose_boundary(sets))
        ),
        sets,
        min_similarity,
    )
    id_lookup = make_lookup(sets.select("node", "id"), ["node"])
    for side in "ab":
        edges = lookup_join(
            edges, id_lookup.renamed({"node": side, "id": f"id_{side}"})
        )
    representatives = make_lookup(
        sets.filter("copies > 1").selectExpr("digest", "id AS representative"),
        ["digest"],
    )
    return SimilarityJoinResult(
        edges.withColumn("ids", array_sort(array("id_a", "id_b"))).selectExpr(
            "ids[0] a", "ids[1] b", "similarity"
        ),
        lookup_join(doc_digests, representatives).select(
            col("id").alias(key), "representative"
        ),
    )


def drop_similar(
    docs: DataFrame, threshold: float = 0.75, shingle: int = 5
) -> DataFrame:
    """Drop near-duplicates, keeping each component's representative and the columns added by :func:`group_similar`."""
    return group_similar(docs, threshold, shingle).filter("is_representative")


def choose_boundary(sets: DataFrame) -> int:
    """Return the set size from which list scans cost less than subset enumeration, using four buckets per doubling."""
    subset_cost = f"{_ENTRY_COST}D * (spare + 2) * (spare + 1) / 2"
    scan_cost = f"{_ENTRY_COST}D * (spare + 1) + scan_cost"
    size_buckets = sorted(
        sets.groupBy(expr("floor(4 * log2(size))"))
        .agg(
            *named_exprs(
                largest="max(size)",
                subsets=f"sum({subset_cost})",
                scans=f"sum({scan_cost})",
            )
        )
        .collect()
    )
    extra_costs = accumulate(
        (row.subsets - row.scans for row in size_buckets), initial=0
    )
    return min(zip(extra_costs, [1, *(row.largest + 1 for row in size_buckets)]))[1]


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    return Fraction(threshold).limit_denominator(10**6)


def _build_distinct_sets(
    corpus: BlockedCorpus, shingle: int, min_similarity: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate rows with the ``digest`` of their shingle sets, and those sets deduplicated by digest."""
    if shingle < 1:
        raise ValueError("a shingle has at least one word")

    def count_in_block(block: Block) -> tuple[np.ndarray, Columns]:
        hashes, shingle_ids, _ = _build_shingle_sets(block.texts, shingle)
        return hashes, [hashes, np.bincount(shingle_ids)]

    def count_in_corpus(hashes: np.ndarray, counts: np.ndarray) -> Columns:
        return [group_hashes(hashes).totals(counts)]

    def select_candidates(block: Block, frequencies: Columns) -> pa.Table:
        return _select_candidate_sets(block, frequencies[0], shingle, min_similarity)

    sets = settle(
        corpus.map(
            select_candidates,
            _SETS_SCHEMA,
            corpus.ask(count_in_block, count_in_corpus, width=1),
        )
    )
    first_exprs = {
        name: f"first({name})" for name in ("size", "shared", "spare", "scan_cost")
    }
    distinct_sets = sets.groupBy("digest").agg(
        *named_exprs(node="min(node)", id="min(id)", copies="count(*)", **first_exprs)
    )
    return sets.select("digest", "node", "id"), settle(distinct_sets)


def _build_shingle_sets(
    texts: TextBuffer, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingle hashes, each text's set as sorted indices into them, and the set bounds."""
    words = split_words(texts)
    lengths = np.diff(words.bounds)
    widths = np.clip(lengths, 1, width)
    counts = lengths - widths + 1
    hashes = hash_spans(lower_ascii(texts).data, words.starts, words.ends)
    shingles = group_hashes(
        rolling_hashes(
            hashes, concat_ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
        )
    )
    pairs = np.sort(segment_ids(lengths_to_bounds(counts)) << 32 | shingles.inverse)
    pairs = pairs[run_bounds(pairs)[:-1]]
    return (
        shingles.keys,
        pairs & 0xFFFFFFFF,
        np.searchsorted(pairs, np.arange(len(words.bounds)) << 32),
    )


def _select_candidate_sets(
    block: Block, frequencies: np.ndarray, width: int, min_similarity: Fraction
) -> pa.Table:
    """Return the sets that share enough shingles with other documents to match, with those shingles rarest first.

    ``spare`` is the number of shared shingles a similar set may lack, so the prefix to scan has length ``spare + 1``.
    """
    hashes, shingle_ids, bounds = _build_shingle_sets(block.texts, width)
    sizes = np.diff(bounds)
    doc_freqs = frequencies[shingle_ids]
    row_indices = segment_ids(bounds)
    shared_counts = segment_sums(doc_freqs > 1, bounds)
    max_missing = (
        shared_counts
        - (sizes * min_similarity.numerator + min_similarity.denominator - 1)
        // min_similarity.denominator
    )
    is_candidate = (max_missing >= 0) & (sizes > 0)
    shared_indices = np.flatnonzero(is_candidate[row_indices] & (doc_freqs > 1))
    shared_indices = shared_indices[
        np.lexsort((doc_freqs[shared_indices], row_indices[shared_indices]))
    ]
    candidates = np.flatnonzero(is_candidate)
    shared_bounds = lengths_to_bounds(shared_counts[is_candidate])
    cumulative_cost = lengths_to_bounds(doc_freqs[shared_indices] - 1)
    digests = [
        blake2b(
            hashes[shingle_ids[bounds[row] : bounds[row + 1]]], digest_size=16
        ).digest()
        for row in candidates
    ]
    return pa.table(
        {
            "node": block.number << _ROW_BITS | candidates,
            "id": block.rows["id"].take(candidates),
            "digest": pa.array(digests, pa.binary()),
            "size": sizes[candidates],
            "shared": to_list_column(
                hashes[shingle_ids[shared_indices]].view(np.int64), shared_bounds
            ),
            "spare": max_missing[candidates].astype(np.int32),
            "scan_cost": cumulative_cost[
                shared_bounds[:-1] + max_missing[candidates] + 1
            ]
            - cumulative_cost[shared_bounds[:-1]],
        }
    )


def _find_connected_components(sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Map each set's ``digest`` to its connected ``component``.

    Pivot rounds continue while many pairs are unresolved and each round resolves a large enough share of them.
    The remaining pairs are then compared exhaustively.
    """
    labels = sets.selectExpr("digest", "node AS component")
    entries = _generate_signatures(sets, min_similarity, choose_boundary(sets))
    pair_count = inf
    pair_budget = 0
    exhaustive = False
    for iteration in count():
        pairs = (
            _generate_unresolved_pairs(entries)
            if exhaustive
            else _generate_pivot_pairs(entries, iteration)
        )
        component_lookup = make_lookup(
            connected_components(_verified(pairs, sets, min_similarity)), ["node"]
        )
        labels = relabel(labels, "component", component_lookup)
        if exhaustive:
            break
        prev_pair_count = pair_count
        entries, entry_count, pair_count = _filter_unresolved_entries(
            relabel(entries, "component", component_lookup), min_similarity
        )
        if not entry_count:
            break
        pair_budget = pair_budget or _PAIRS_PER_ENTRY * entry_count
        exhaustive = pair_count <= pair_budget or pair_count > 0.75 * prev_pair_count
    return labels


def _generate_signatures(
    sets: DataFrame, min_similarity: Fraction, boundary: int
) -> DataFrame:
    """Generate one entry per set and signature.

    ``rest`` is an upper bound on the overlap with a set that shares no earlier signature. Small sets that are big
    enough to match a large set are also added to the inverted lists but do not scan them (``leads`` is false). A set
    small enough to match on a single shared shingle cannot rely on two-shingle subsets, so it scans too.
    """
    numerator, denominator = min_similarity.as_integer_ratio()
    common_cols = [
        "node",
        "node AS component",
        "size",
        "float(scan_cost / size) AS commonness",
    ]
    scan_condition = f"size >= {boundary} OR size * {numerator} <= {denominator}"
    list_entries = (
        sets.filter(
            f"{scan_condition} OR size * {denominator} >= {boundary * numerator}"
        )
        .selectExpr(
            "*", "posexplode(slice(shared, 1, spare + 1)) AS (place, signature)"
        )
        .selectExpr(
            "signature",
            *common_cols,
            "size(shared) - place AS rest",
            f"{scan_condition} AS leads",
        )
    )
    subset_entries = (
        sets.filter(f"size < {boundary}")
        .selectExpr("*", "posexplode(slice(shared, 1, spare + 2)) AS (place, later)")
        .selectExpr("*", "explode(slice(shared, 1, place)) AS earlier")
        .selectExpr(
            "xxhash64(earlier, later)", *common_cols, "size(shared) - place + 1", "true"
        )
    )
    return list_entries.union(subset_entries).withColumn("outside", lit(True))


def _generate_pivot_pairs(entries: DataFrame, iteration: int) -> DataFrame:
    """Pair each entry with its signature's pivot.

    The first round picks the set with the highest ``commonness``; later rounds prefer a random set outside the
    signature's largest component.
    """
    rank_expr = f"xxhash64(node, {iteration})" if iteration else "commonness"
    pivot_expr = f"max(if(leads, struct(outside, {rank_expr}, struct({', '.join(_ENTRY_COLUMNS)}) AS entry), NULL)).entry"
    pivots = (
        entries.groupBy("signature")
        .agg(*named_exprs(other=pivot_expr, members="count(*)"))
        .filter("members > 1")
    )
    return salted_join(entries, pivots, ["signature"])


def _generate_unresolved_pairs(entries: DataFrame) -> DataFrame:
    """Pair each entry with the entries that share its signature and are outside that signature's largest component."""
    outside_entries = entries.filter("outside").select(
        "signature", struct(*_ENTRY_COLUMNS).alias("other")
    )
    return salted_join(entries, outside_entries, ["signature"]).filter(
        "NOT outside OR node < other.node"
    )


def _filter_unresolved_entries(
    entries: DataFrame, min_similarity: Fraction
) -> tuple[DataFrame, int, float]:
    """Return the entries whose signatures span multiple components, plus the unresolved entry and pair counts."""
    signatures = make_lookup(
        entries.groupBy("signature", "component")
        .agg(*named_exprs(members="count(*)", smallest="min(size)", led="any(leads)"))
        .groupBy("signature")
        .agg(
            *named_exprs(
                main="max(struct(members, component))",
                total="sum(members)",
                low="min(smallest)",
                led="any(led)",
            )
        )
        .filter("led AND main.members < total")
        .selectExpr(
            "signature",
            "main.component AS main",
            "total",
            "total - main.members AS outsiders",
            "low",
        ),
        ["signature"],
        entries="sum(total)",
        pairs="sum(double(total) * outsiders)",
    )
    remaining = (
        lookup_join(entries, signatures)
        .filter(_meets_threshold_sql("rest", "size + low", min_similarity))
        .selectExpr(
            "signature", *_ENTRY_COLUMNS, "commonness", "component <> main AS outside"
        )
    )
    return settle(remaining), signatures.metrics["entries"], signatures.metrics["pairs"]


def _verified(pairs: DataFrame, sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return component edges ``(a, b)`` for the candidate pairs whose exact similarity meets the threshold."""
    candidates = settle(
        pairs.filter("component <> other.component AND (leads OR other.leads)")
        .filter(
            _meets_threshold_sql(
                "least(rest, other.rest)", "size + other.size", min_similarity
            )
        )
        .selectExpr(
            "node",
            "other.node AS partner",
            "component AS a",
            "other.component AS b",
            "size + other.size AS n",
        )
        .distinct()
    )
    with_node_set = salted_join(candidates, sets.select("node", "shared"), ["node"])
    partner_sets = sets.selectExpr("node AS partner", "shared AS theirs")
    with_both_sets = salted_join(
        with_node_set, partner_sets, ["partner"], counted_in=candidates
    )
    overlaps = settle(
        with_both_sets.selectExpr(
            "a", "b", "n", "size(array_intersect(shared, theirs)) AS overlap"
        )
    )
    return overlaps.filter(
        _meets_threshold_sql("overlap", "n", min_similarity)
    ).selectExpr("a", "b", "overlap / (n - overlap) similarity")


def _meets_threshold_sql(overlap: str, size_sum: str, min_similarity: Fraction) -> str:
    """Build a SQL predicate for whether two sets meet the threshold, given their overlap and the sum of their sizes."""
    return f"{overlap} * {min_similarity.numerator + min_similarity.denominator}L >= ({size_sum}) * {min_similarity.numerator}L"


def _build_membership_responses(members: DataFrame) -> BlockResponses:
    """Build per-block responses with each candidate row's component membership.

    The columns are the row index, the component's smallest key, whether that key is null, the component size, and
    whether the row is the representative.
    """
    representative_expr = "min(struct(id IS NULL AS missing, id, digest, node))"
    components = members.groupBy("component").agg(
        *named_exprs(leader=representative_expr, members="count(*)")
    )
    membership = lookup_join(
        members, make_lookup(components, ["component"])
    ).selectExpr(
        f"shiftright(node, {_ROW_BITS}) AS block",
        f"node % {1 << _ROW_BITS} AS place",
        "coalesce(leader.id, 0) AS id",
        "leader.missing",
        "members",
        "node = leader.node AS leads",
    )

    def to_messages(table: pa.Table) -> pa.Table:
        block_ids, *columns = (column.to_numpy() for column in table.columns)
        return build_direct_messages(block_ids, 0, columns)

    return BlockResponses(
        settle(membership.groupBy("block").applyInArrow(to_messages, MESSAGE_SCHEMA)),
        width=5,
    )
