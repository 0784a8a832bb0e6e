"""Score text quality by k-nearest-neighbour voting in a latent semantic space.

A text's terms are its hashed words, the shapes of its words and word pairs, and the distances between repeated words
and phrases. The latent space is spanned by the leading singular vectors of the labelled texts' term matrix.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, pmod, xxhash64

from claimloom.functions.text import quoted
from claimloom.llm.arrays import (
    GOLDEN,
    TextBuffer,
    argsort_hashes,
    hash_spans,
    to_list_column,
    segment_ids,
    split_words,
    texts_from_arrow,
)
from claimloom.llm.frames import annotate_texts, rebatch_by_size, settle
from claimloom.operators.lookup import lookup_join, make_lookup

# Term matrix columns per feature group: word shapes, shape bigrams, word and phrase repeat distances, hashed words.
_TERM_GROUP_SIZES = (256, 256, 16, 16, 224)
_NUM_TERMS = sum(_TERM_GROUP_SIZES)
_BATCH_BYTES, _ROW_BYTES = 2 * 2**20, 512
_CELLS_PER_PRODUCT = 2**21
_SAMPLE_SHARDS = 4


class QualityModel(NamedTuple):
    """The projection from terms to the latent space, with the training examples' latent unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 16_000
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``most`` labelled ids, sampled by a hash of ``doc_id``.

    Null ids and null labels are ignored. Multiple labels for the same id are averaged.
    """
    sampled_labels_df = (
        labels.select("doc_id", col(quoted(label)).cast("double").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    return lookup_join(
        docs.select("doc_id", "text"), make_lookup(sampled_labels_df, ["doc_id"])
    ).select("text", "label")


def fit_quality_model(
    examples: DataFrame, rank: int = 48, most: int = 16_000
) -> QualityModel:
    """Learn the latent space from ``examples``, which have a ``text`` and a ``label`` between 0 and 1.

    ``most`` caps the number of distinct training texts, and therefore the broadcast size (``4 * rank`` bytes per text).
    Larger inputs are sampled by hash. Duplicate texts count once, with their mean label. The term matrix stays on the
    executors.
    """

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES, _ROW_BYTES):
            yield batch.drop_columns("text").append_column(
                "terms",
                _matrix_to_lists(build_term_matrix(texts_from_arrow(batch["text"]))),
            )

    labelled_df = examples.selectExpr(
        "text", "xxhash64(text) AS lot", "double(label) AS label"
    ).dropna(subset="label")
    features_df = settle(
        labelled_df.mapInArrow(
            extract_terms, "lot bigint, label double, terms array<float>"
        )
    )
    sampled_labels_df = (
        features_df.groupBy("lot")
        .agg(avg("label").alias("label"))
        .orderBy("lot")
        .limit(most)
    )
    sample_df = settle(
        features_df.drop("label")
        .join(broadcast(sampled_labels_df), "lot")
        .dropDuplicates(["lot"])
    )
    shards = sample_df.groupBy(pmod("lot", _SAMPLE_SHARDS))

    stats = shards.applyInArrow(
        _compute_term_stats,
        "lot bigint, texts bigint, holders array<float>, products array<float>",
    )
    stats = stats.toArrow().sort_by("lot")
    idf = 1 + np.log(
        (1 + sum(stats["texts"].to_pylist()))
        / (1 + _lists_to_matrix(stats["holders"], _NUM_TERMS).sum(axis=0))
    )
    gram_matrix = (
        _lists_to_matrix(stats["products"], _NUM_TERMS**2)
        .sum(axis=0, dtype=np.float64)
        .reshape(_NUM_TERMS, _NUM_TERMS)
    )
    _, eigenvectors = np.linalg.eigh(gram_matrix * np.outer(idf, idf))
    projection = (idf[:, None] * eigenvectors[:, -rank:]).astype(np.float32)

    def project_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        latent = _normalize_rows(
            _lists_to_matrix(shard["terms"], _NUM_TERMS) @ projection
        )
        return shard.select(["lot", "label"]).append_column(
            "latent", _matrix_to_lists(latent)
        )

    projected = (
        shards.applyInArrow(
            project_shard, "lot bigint, label double, latent array<float>"
        )
        .toArrow()
        .sort_by("lot")
    )
    return QualityModel(
        projection,
        _lists_to_matrix(projected["latent"], projection.shape[1]),
        projected["label"].to_numpy(),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    num_neighbours: int = 15,
    threshold: float = 0.3,
    text: str = "text",
) -> DataFrame:
    """Add ``score``, the similarity-weighted mean label of each full text's nearest neighbours, and ``predicted``.

    ``predicted`` is 1 when the score is at least ``threshold``. Scores depend only on the text, so identical texts get
    the same score. All training examples tied with the last of the ``num_neighbours`` are included. A text with no
    similar example, such as a null or blank one, gets the mean training label. If the model has no examples, every
    score is 0.5. No shuffle is required.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> list:
        local_model = QualityModel(*model_bc.value)
        scores = compute_knn_scores(
            _normalize_rows(
                build_term_matrix(texts_from_arrow(texts)) @ local_model.projection
            ),
            local_model,
            num_neighbours,
        )
        return [scores, (scores >= threshold).astype(np.int32)]

    return annotate_texts(
        docs, text, score_batch, "score double, predicted int", _BATCH_BYTES, _ROW_BYTES
    )


def compute_knn_scores(
    vectors: np.ndarray, model: QualityModel, num_neighbours: int
) -> np.ndarray:
    """Score unit vectors in blocks, using their exact cosine similarity to every training example.

    Votes are weighted by the eighth power of the cosine, so that a few close neighbours outweigh many distant ones.
    """
    if not len(model.labels):
        return np.full(len(vectors), 0.5)
    scores = np.full(len(vectors), model.labels.mean())
    k = min(num_neighbours, len(model.labels))
    block_size = max(1, _CELLS_PER_PRODUCT // len(model.labels))
    for start in range(0, len(vectors), block_size):
        cosines = vectors[start : start + block_size] @ model.vectors.T
        cutoffs = np.maximum(
            np.partition(cosines, -k, axis=1)[:, [-k]], np.finfo(np.float32).eps
        )
        row_idx, neighbour_idx = np.divmod(
            np.flatnonzero(cosines >= cutoffs), len(model.labels)
        )
        weights = cosines[row_idx, neighbour_idx].astype(np.float64) ** 8
        label_sums, weight_sums = (
            np.bincount(row_idx, values, len(cosines))
            for values in (weights * model.labels[neighbour_idx], weights)
        )
        np.divide(
            label_sums,
            weight_sums,
            out=scores[start : start + block_size],
            where=weight_sums > 0,
        )
    return scores


def build_term_matrix(texts: TextBuffer) -> np.ndarray:
    """Build a document-term matrix holding the square root of each term's frequency relative to the word count."""
    words = split_words(texts)
    row_idx = segment_ids(words.bounds)
    hashes = hash_spans(texts.data, words.starts, words.ends)
    byte_offsets = (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    )
    first, second, last = (
        _BYTE_CLASSES[texts.data[offsets]] for offsets in byte_offsets
    )
    word_shapes = first << 8 | last
    length_buckets = np.minimum(words.ends - words.starts, 12).view(np.uint64) // 3

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.append(np.uint64(0), values)
        shifted[words.bounds] = 0
        return shifted[:-1]

    terms = (
        (word_shapes << 16 | second << 8 | length_buckets) * GOLDEN >> 32,
        (word_shapes << 16 | lag(word_shapes)) * GOLDEN >> 32,
        _repeat_distance_bits(hashes, row_idx),
        _repeat_distance_bits(
            lag(lag(hashes) * GOLDEN + hashes) * GOLDEN + hashes, row_idx
        ),
        hashes >> 32,
    )
    word_counts = np.diff(words.bounds)
    term_counts = [
        np.bincount(
            row_idx * width + term.view(np.int64) % width,
            minlength=len(word_counts) * width,
        ).reshape(-1, width)
        for term, width in zip(terms, _TERM_GROUP_SIZES)
    ]
    return np.sqrt(
        np.hstack(term_counts) / np.maximum(word_counts, 1)[:, None], dtype=np.float32
    )


def _repeat_distance_bits(hashes: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each hash's previous occurrence in the same text, or 0 if none."""
    keys = hashes + row_idx.view(np.uint64) * GOLDEN
    order = argsort_hashes(keys)
    repeat_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    distance_bits = np.zeros(len(keys), np.int64)
    distance_bits[order[repeat_idx + 1]] = np.minimum(
        np.frexp(order[repeat_idx + 1] - order[repeat_idx])[1], 15
    )
    return distance_bits


def _compute_term_stats(shard: pa.Table) -> pa.Table:
    """Compute a shard's document count, per-term document frequencies and term Gram matrix."""
    shard = shard.sort_by("lot")
    matrix = _lists_to_matrix(shard["terms"], _NUM_TERMS)
    doc_freqs = np.count_nonzero(matrix, axis=0).astype(np.float32)[None]
    gram_matrix = (matrix.T @ matrix).reshape(1, -1)
    columns = [
        shard["lot"][:1],
        [len(matrix)],
        _matrix_to_lists(doc_freqs),
        _matrix_to_lists(gram_matrix),
    ]
    return pa.table(columns, ["lot", "texts", "holders", "products"])


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_list_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _lists_to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.float32(1e-20)
    )


def _classify_byte(byte: int) -> int:
    """Classify a byte as uppercase, lowercase (including non-ASCII) or digit. Any other byte is its own class."""
    char = chr(byte) if byte < 128 else "a"
    return ord(
        "A"
        if char.isupper()
        else "a" if char.islower() else "0" if char.isdigit() else char
    )


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint64)
