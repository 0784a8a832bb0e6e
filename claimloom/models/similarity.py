"""Approximate nearest-neighbour search for prescribers by the Jaccard similarity of their drug sets.

Comparing all pairs that share a drug is quadratic. Instead, the drugs are randomly permuted and prescribers are
sorted by their permuted drug lists. Two lists share their first k drugs about as often as k MinHashes match, so
similar prescribers sort close together. Each is compared with a fixed number of neighbours, and repeating this
over several permutations improves recall. Compute and shuffle scale linearly with the number of prescribers,
even if a third of them have identical drug sets. Similarity scores are exact; only candidate selection is
approximate.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, dense_rank, desc, expr

from claimloom.functions.aggregates import named_exprs
from claimloom.operators.filters import filter_non_empty
from claimloom.operators.ranking import with_position
from claimloom.schema import DRUG, NPI
from claimloom.shipping import pickle_module_by_value
from claimloom.workspace import materialize_with_metrics

pickle_module_by_value(__name__)


def find_similar_prescribers(
    records: DataFrame,
    peers: int = 5,
    min_drugs: int = 5,
    num_permutations: int = 8,
    neighbourhood: int = 256,
) -> DataFrame:
    """Return up to ``peers`` peers, ranked by similarity, for each prescriber with at least ``min_drugs`` drugs.

    Increasing ``num_permutations`` or ``neighbourhood`` (the block size) improves recall at a higher compute cost.
    """
    drug_sets_df, metrics = materialize_with_metrics(
        filter_non_empty(records, NPI, DRUG)
        .groupBy(NPI)
        .agg(*named_exprs(drugs=f"collect_set(xxhash64({DRUG}))"))
        .filter(f"size(drugs) >= {min_drugs:d}")
    )
    permuted_df = drug_sets_df.withColumn(
        "ordering", expr(f"explode(sequence(1, {num_permutations:d}))")
    ).withColumn(
        "drugs", expr("sort_array(transform(drugs, drug -> xxhash64(ordering, drug)))")
    )
    # Assign blocks by global sort position so they do not depend on partitioning. Adjacent blocks overlap.
    row_index = f"(position - 1) % {max(metrics['row_count'], 1)}"
    overlap = neighbourhood // 8
    block_ids = f"sequence(greatest({row_index} - {overlap}, 0) DIV {neighbourhood}, {row_index} DIV {neighbourhood})"

    def find_nearest(block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                _find_nearest_in_block(
                    block.sort_by(NPI).combine_chunks().to_batches()[0], peers
                )
            ]
        )

    candidates_df = (
        with_position(permuted_df, [asc("ordering"), asc("drugs"), asc(NPI)])
        .selectExpr("ordering", f"explode({block_ids}) AS block", NPI, "drugs")
        .groupBy("ordering", "block")
        .applyInArrow(find_nearest, f"{NPI} string, peer_npi string, similarity double")
    )
    rank_window = Window.partitionBy(NPI).orderBy(desc("similarity"), "peer_npi")
    return (
        candidates_df.select(
            NPI, dense_rank().over(rank_window).alias("rank"), "peer_npi", "similarity"
        )
        .filter(f"rank <= {peers:d}")
        .distinct()
    )


def _find_nearest_in_block(block: pa.RecordBatch, peers: int) -> pa.RecordBatch:
    """Return each row's nearest neighbours. The block must be sorted by NPI so that ties go to the lowest NPI."""
    _, drug_indices, prescriber_counts = np.unique(
        block["drugs"].flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    # Only drugs with multiple prescribers in the block can be in an intersection, so only those get a matrix column.
    column_indices = np.cumsum(prescriber_counts > 1) - 1
    is_shared = prescriber_counts[drug_indices] > 1
    incidence_matrix = np.zeros((len(block), column_indices[-1] + 1), dtype=np.float32)
    incidence_matrix[
        pc.list_parent_indices(block["drugs"]).to_numpy()[is_shared],
        column_indices[drug_indices[is_shared]],
    ] = 1
    intersection_sizes = (incidence_matrix @ incidence_matrix.T).astype(np.float64)
    set_sizes = pc.list_value_length(block["drugs"]).to_numpy()
    similarity = intersection_sizes / (
        set_sizes[:, None] + set_sizes - intersection_sizes
    )
    np.fill_diagonal(similarity, 0)

    row_indices = np.arange(len(block))
    matches = []
    for _ in range(peers):
        nearest_indices = similarity.argmax(axis=1)
        matches.append(
            (row_indices, nearest_indices, similarity[row_indices, nearest_indices])
        )
        similarity[row_indices, nearest_indices] = 0
    source_indices, peer_indices, scores = map(np.concatenate, zip(*matches))
    pairs = pa.record_batch(
        {
            NPI: block[NPI].take(source_indices),
            "peer_npi": block[NPI].take(peer_indices),
            "similarity": scores,
        }
    )
    return pairs.filter(scores > 0)
