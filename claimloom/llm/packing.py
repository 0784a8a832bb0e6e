"""Pack tokenized documents into fixed-capacity training sequences while minimizing padding."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from claimloom.functions.aggregates import named_exprs
from claimloom.functions.text import quoted
from claimloom.llm.arrays import (
    TextBuffer,
    to_binary_column,
    lengths_to_bounds,
    concat_ranges,
)
from claimloom.llm.frames import (
    ARROW_BATCH_BYTES_KEY,
    PassthroughColumns,
    rebatch_by_size,
    settle,
)
from claimloom.llm.packing_plan import PackingPlan, plan_sequences
from claimloom.llm.tokens import get_encoder, broadcast_tokenizer
from claimloom.operators.lookup import lookup_join, make_lookup
from claimloom.session import session_settings
from claimloom.workspace import new_scratch_dir

_BATCH_BYTES = 2 * 2**20
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer: str | None = None,
    eos_token_id: int = 0,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, and split it into pieces only if it exceeds ``capacity``.

    The first piece holds the remainder and all others are full. A null or empty text yields only the EOS token. Rows
    with null or duplicate keys are processed normally. Other input columns are dropped.

    Returns ``key``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and ``ids``
    (token ids encoded as little-endian unsigned 32-bit integers).
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)
    input_df = docs.select(
        col(quoted(key)).alias("key"), col(quoted(text)).alias("text")
    )
    schema = StructType(
        [
            input_df.schema["key"],
            *StructType.fromDDL("piece int, start bigint, length bigint, ids binary"),
        ]
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            encoded = get_encoder(tokenizer_bc).encode(batch["text"])
            bounds = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy(), bounds[1:], eos_token_id
            ).astype("<u4")
            extra_pieces, remainder = np.divmod(np.diff(bounds), capacity)
            doc_idx = np.repeat(np.arange(len(batch)), extra_pieces + 1)
            piece_idx = concat_ranges(0, extra_pieces + 1)
            lengths = np.where(piece_idx > 0, capacity, remainder[doc_idx] + 1)
            starts = remainder[doc_idx] + 1 + piece_idx * capacity - lengths
            binary_ids = to_binary_column(
                TextBuffer(ids.view(np.uint8), 4 * lengths_to_bounds(lengths))
            )
            columns = [
                batch["key"].take(doc_idx),
                piece_idx.astype(np.int32),
                starts,
                lengths,
                binary_ids,
            ]
            yield pa.record_batch(columns, schema.names)

    return input_df.mapInArrow(chunk_batches, schema).withColumnRenamed("key", key)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, length: str = "length"
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` so that each sequence is filled contiguously from 0, up to ``capacity``.

    Only the length histogram is collected to the driver. Pieces of the same length are ranked without repartitioning
    and assigned to the packing plan's slots for that length, so a dominant length does not cause task skew. Duplicate
    rows get distinct slots. Both columns are null if a row's length is null or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    passthrough = PassthroughColumns(pieces)
    length_col = col(passthrough.alias_of(length))
    validated_df = passthrough.rows.withColumn(
        "length", when(length_col.between(1, capacity), length_col).cast("bigint")
    )
    numbered_df = validated_df.sortWithinPartitions("length").withColumns(
        {"run": spark_partition_id(), "number": monotonically_increasing_id()}
    )
    # The generated ids depend on row order, so materialize them before any downstream use.
    scratch_dir = new_scratch_dir(spark, "pieces")
    with session_settings(spark, {ARROW_BATCH_BYTES_KEY: _BATCH_BYTES}):
        numbered_df.write.parquet(scratch_dir, compression="zstd")
    materialized_df = spark.read.schema(numbered_df.schema).parquet(scratch_dir)

    run_stats_df = settle(
        materialized_df.filter("length IS NOT NULL")
        .groupBy("length", "run")
        .agg(*named_exprs(pieces="count(*)", lowest="min(number)"))
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for piece_length, count in run_stats_df.groupBy("length").sum("pieces").collect():
        histogram[piece_length] = count

    preceding_count = F.sum("pieces").over(
        Window.partitionBy("length").orderBy("run")
    ) - col("pieces")
    rank_offsets = make_lookup(
        run_stats_df.select(
            "length", "run", (preceding_count - col("lowest")).alias("shift")
        ),
        ["length", "run"],
    )
    ranked_df = lookup_join(materialized_df, rank_offsets, "left").withColumn(
        "rank", expr("number + shift")
    )
    slots_df = broadcast(
        _build_slots(spark, plan_sequences(histogram)).withColumnRenamed(
            "length", "slot_length"
        )
    )
    assigned_df = ranked_df.join(
        slots_df,
        expr("length = slot_length AND rank - first_rank BETWEEN 0 AND pieces - 1"),
        "left",
    )
    output_columns = {
        "sequence_id": expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        "offset": expr("first_offset + (rank - first_rank) % per_sequence * length"),
    }
    return passthrough.restore(
        assigned_df.withColumns(output_columns), list(output_columns)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated ``ids`` and start ``offsets`` of its pieces."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        *named_exprs(parts="sort_array(collect_list(struct(offset, ids)))")
    )
    ids_sql = "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part))"
    return grouped_df.filter("sequence_id IS NOT NULL").selectExpr(
        "sequence_id", f"{ids_sql} AS ids", "parts.offset AS offsets"
    )


def _build_slots(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Assign a range of piece ranks to each length in each packing pattern. The capacity bounds the table size."""
    slots, next_rank, sequence_id = [], {}, 0
    for lengths, count in plan:
        offset = 0
        for length, group in groupby(lengths):
            per_sequence = len(list(group))
            first_rank = next_rank.get(length, 0)
            slots.append(
                (
                    length,
                    first_rank,
                    count * per_sequence,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] = first_rank + count * per_sequence
            offset += per_sequence * length
        sequence_id += count
    return spark.createDataFrame(
        pa.table(
            list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
            _SLOT_COLUMNS,
        )
    )
