"""Approximate nearest-neighbour search by inner product, using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted array of the vectors' random-hyperplane hashes. A query descends to its longest prefix match and
then ascends all trees in lockstep. It stops at the depth where a vector as close as its current k-th neighbour would
have been found with the target probability (Aumüller, Christiani, Pagh and Vesterli, 2019). The recall guarantee
therefore holds for any data: queries on clustered data stop near the leaves, and unclustered data needs more candidates.
"""

from math import acos, ceil, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, size, xxhash64

from claimloom.functions.text import quoted
from claimloom.llm.arrays import concat_ranges
from claimloom.session import get_shuffle_partitions

_HASH_BITS = 32
_SMALL_BLOCK_ROWS = 2**10


class LSHForest:
    """LSH index for one shard. All trees share one sorted array, with the tree index in the bits above the hash."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        self._vectors, norms = vectors, _norms(vectors)
        self._planes = np.random.default_rng(seed).standard_normal(
            (trees, _HASH_BITS, vectors.shape[1] + 1), np.float32
        )
        self._roots = np.arange(trees) << _HASH_BITS
        # An extra dimension gives all vectors the same norm, so the largest inner product has the smallest angle.
        self._lifted = np.column_stack(
            (vectors / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2))
        ).astype("f4")
        hashes = np.stack(
            [_sign_bits(self._lifted @ planes.T) for planes in self._planes]
        )
        order = np.argsort(hashes, axis=1)
        self._rows = order.astype(np.int32).ravel()
        self._keys = (
            np.take_along_axis(hashes, order, axis=1) | self._roots[:, None]
        ).ravel()

    def search(
        self, query: np.ndarray, k: int, recall: float, excluded: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` candidates not in ``excluded`` and their exact inner products, breaking ties by row."""
        rows, cosines = self.ascend(query, k, recall, excluded)
        if len(rows) > k:
            tolerance = 4 * (len(query) + 1) * np.finfo(np.float32).eps
            rows = rows[cosines >= np.partition(cosines, -k)[-k] - tolerance]
        scores = (self._vectors[rows] * query).sum(axis=1)
        top_k = np.lexsort((rows, -scores))[:k]
        return rows[top_k], scores[top_k]

    def ascend(
        self, query: np.ndarray, k: int, recall: float, excluded: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that share a long enough hash prefix with the query, and their float32 cosines."""
        unit_query = np.append(query / _norms(query[None]), 0).astype(np.float32)
        keys = _sign_bits(self._planes @ unit_query) | self._roots
        left = right = np.searchsorted(self._keys, keys)
        adjacent_keys = self._keys.take(np.stack((left - 1, left)), mode="clip")
        unmatched_bits = min(int((adjacent_keys ^ keys).min()).bit_length(), _HASH_BITS)

        visited = np.zeros(len(self._vectors), bool)
        visited[excluded] = True
        rows = np.zeros(0, np.int64)
        cosines = np.zeros(0, np.float32)
        for masked_bits in range(unmatched_bits, _HASH_BITS + 1):
            prefixes = keys >> masked_bits << masked_bits
            lower = self._keys.searchsorted(prefixes)
            upper = self._keys.searchsorted(prefixes + (1 << masked_bits))
            if masked_bits and (upper - lower).sum() < k:
                continue
            prev_visited = visited.copy()
            visited[
                self._rows.take(
                    concat_ranges(
                        np.append(lower, right), np.append(left - lower, upper - right)
                    )
                )
            ] = True
            left = lower
            right = upper
            new_rows = np.flatnonzero(visited ^ prev_visited)
            rows = np.append(rows, new_rows)
            cosines = np.append(cosines, self._lifted.take(new_rows, 0) @ unit_query)
            if len(rows) >= k:
                angle = acos(max(-1, min(1, np.partition(cosines, -k)[-k])))
                collision_prob = (1 - angle / pi) ** (_HASH_BITS - masked_bits)
                if 1 - (1 - collision_prob) ** len(keys) >= recall:
                    break
        return rows, cosines


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    trees: int = 64,
    shard_rows: int = 2**15,
    block_rows: int = 2**14,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return the approximate top ``k`` rows by inner product for each query, or all rows if there are fewer.

    Each true neighbour is found with a probability of at least ``recall``. All rows are indexed, in shards of about
    ``shard_rows``. The shard hash includes the id, so identical vectors do not cause skew. Queries are replicated to
    every shard in blocks of up to about ``block_rows``; the block size does not affect the results.

    Rows are ignored if their id is null or their vector is null, empty, zero or has a null or non-finite component.
    A query matches only vectors of the same dimension and never its own id. Identical rows are deduplicated. Different
    vectors with the same id are treated as separate candidates and separate queries. Other columns are dropped.

    Returns ``query_id``, ``rank`` (1-based, smaller id first on ties), ``vec_id`` and ``score`` (exact inner product).
    """
    valid_vectors = _select_valid_vectors(vectors, key, vector)
    valid_queries = _select_valid_vectors(queries, key, vector)
    num_shards = max(1, ceil(valid_vectors.count() / shard_rows))
    num_blocks = count_blocks(
        valid_queries.count(),
        block_rows,
        ceil(get_shuffle_partitions(vectors.sparkSession) / num_shards),
    )

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucket_expr = f"int(pmod(xxhash64(id, vector), {num_buckets})) AS {bucket_col}"
        return df.selectExpr(
            "*",
            bucket_expr,
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
        )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, recall, trees)

    tiles = assign_tiles(
        valid_vectors, "shard", num_shards, "block", num_blocks
    ).unionByName(
        assign_tiles(
            valid_queries, "block", num_blocks, "shard", num_shards
        ).withColumn("query", xxhash64("vector")),
        True,
    )
    tile_keys = ("shard", "block", "dimensions")
    candidates = (
        tiles.withColumn("dimensions", size("vector"))
        .repartition(min(4 * num_shards * num_blocks, 2**16), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            search, "query_id bigint, query bigint, vec_id bigint, score double"
        )
    )
    rank_window = Window.partitionBy("query_id", "query").orderBy(
        desc("score"), "vec_id"
    )
    ranked = candidates.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def count_blocks(queries: int, block_rows: int, tasks_per_shard: int) -> int:
    """Return the number of query blocks.

    Every block copies and reindexes each shard, so smaller blocks are used only to fill idle task slots.
    """
    return max(
        1,
        ceil(queries / block_rows),
        min(tasks_per_shard, ceil(queries / _SMALL_BLOCK_ROWS)),
    )


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    return (
        df.selectExpr(
            f"bigint({quoted(key)}) AS id",
            f"cast({quoted(vector)} AS array<double>) AS vector",
        )
        .filter(
            "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
        )
        .distinct()
    )


def _search_tile(tile: pa.Table, k: int, recall: float, trees: int) -> pa.Table:
    """Return the top ``k`` neighbours in one shard for each query in one block."""
    queries = tile.filter(tile["query"].is_valid())
    vectors = tile.filter(tile["query"].is_null()).sort_by("id")
    ids = vectors["id"].to_numpy()
    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(vectors):
        forest = LSHForest(_to_matrix(vectors), trees, seed=tile["shard"][0].as_py())
        for query_index, (query_id, query) in enumerate(
            zip(queries["id"].to_numpy(), _to_matrix(queries))
        ):
            rows, scores = forest.search(
                query,
                k,
                recall,
                slice(ids.searchsorted(query_id), ids.searchsorted(query_id, "right")),
            )
            matches.append((np.full(len(rows), query_index), ids[rows], scores))
    query_indices, neighbour_ids, scores = map(np.concatenate, zip(*matches))
    query_keys = queries.select(["id", "query"]).take(query_indices)
    return pa.table(
        [*query_keys.columns, neighbour_ids, scores],
        ["query_id", "query", "vec_id", "score"],
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norms of non-zero vectors, scaling first to avoid overflow or underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _sign_bits(projections: np.ndarray) -> np.ndarray:
    return np.packbits(projections > 0, axis=-1).view(">u4")[..., 0].astype(np.int64)
