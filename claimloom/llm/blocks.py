"""Compute corpus-wide counts for every word, window or n-gram, shuffling about nine bytes per key.

One Spark row per window would take several times the size of the corpus, so documents are stored in blocks of a few
megabytes instead. Each block pre-aggregates its keys and sends one row of arrays to each hash bucket. Spark groups
those rows by bucket, and the totals are sent back in key order, without the keys or their positions.

Both block and bucket groups are bounded in size. A bucket receives at most one entry per block for each key, regardless
of skew, and the bucket count scales with the measured corpus size. Rows are identified by their position in a stored
block, so null and duplicate ids need no special handling, and a retried task produces identical output.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from claimloom.llm.arrays import TextBuffer, texts_from_arrow
from claimloom.llm.frames import (
    ARROW_BATCH_BYTES_KEY,
    PassthroughColumns,
    rebatch_by_size,
    settle,
)
from claimloom.llm.parcels import (
    MESSAGE_SCHEMA,
    Columns,
    Mail,
    Route,
    build_message_batch,
)
from claimloom.session import session_settings, get_shuffle_partitions
from claimloom.workspace import materialize_with_metrics

BLOCK_BYTES_KEY = "spark.claimloom.llm.blockBytes"
MAX_FAN_OUT_KEY = "spark.claimloom.llm.widestFan"


class Block(NamedTuple):
    """A batch of complete documents: a block number that is unique in the corpus, the rows and their texts."""

    number: int
    rows: pa.Table
    texts: TextBuffer


class BlockResponses(NamedTuple):
    """Materialized response messages addressed to blocks, each with ``width`` integer arrays."""

    parcels: DataFrame
    width: int

    def totals(
        self, metrics_fn: Callable[..., Sequence[int]], num_metrics: int
    ) -> list[int]:
        """Apply ``metrics_fn`` to each message's arrays and sum each of its ``num_metrics`` results over the corpus."""
        names = [f"figure_{index}" for index in range(num_metrics)]

        def compute_batch_metrics(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                metrics = [
                    metrics_fn(*Mail.of(batch[row : row + 1]).columns)
                    for row in range(len(batch))
                ]
                yield pa.record_batch(
                    list(np.array(metrics, np.int64).sum(axis=0)[:, None]), names
                )

        partial_sums = self.parcels.mapInArrow(
            compute_batch_metrics, ", ".join(f"{name} bigint" for name in names)
        )
        return [total or 0 for total in partial_sums.groupBy().sum().first()]


class BlockedCorpus:
    """Documents materialized once as compressed blocks in shared storage.

    ``derived`` defines named expressions over ``docs`` that tasks can read from ``Block.rows``.
    """

    def __init__(self, docs: DataFrame, text: str, **derived: Column) -> None:
        spark = docs.sparkSession
        self._passengers = PassthroughColumns(docs)
        self._text = text = self._passengers.alias_of(text)
        self._block_bytes = block_bytes = int(
            spark.conf.get(BLOCK_BYTES_KEY, str(4 * 2**20))
        )
        self._widest_fan = int(spark.conf.get(MAX_FAN_OUT_KEY, "4096"))
        if not 0 < block_bytes <= 2**26 or self._widest_fan < 2:
            raise ValueError(
                f"{BLOCK_BYTES_KEY} must lie between 1 and {2**26}, and {MAX_FAN_OUT_KEY} be 2 or more"
            )

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for number, rows in enumerate(
                rebatch_by_size(batches, text, block_bytes),
                TaskContext.get().partitionId() << 20,
            ):
                yield _serialize_block(number, rows, rows[text].nbytes)

        rows = docs.select("*", *derived.values()).toDF(
            *self._passengers.rows.columns, *derived
        )
        with session_settings(spark, {ARROW_BATCH_BYTES_KEY: block_bytes}):
            self._blocks, metrics = materialize_with_metrics(
                rows.mapInArrow(build_blocks, MESSAGE_SCHEMA), text_bytes="sum(length)"
            )
        self._count = metrics["row_count"]
        self._text_bytes = metrics["text_bytes"] or 0

    def group_count(self, blocks_per_group: float) -> int:
        """Return the group count for about ``blocks_per_group`` blocks each, at least the shuffle partition count."""
        required_groups = (
            int(self._text_bytes / (blocks_per_group * self._block_bytes)) + 1
        )
        return max(required_groups, get_shuffle_partitions(self._blocks.sparkSession))

    def map(
        self,
        block_fn: Callable[..., pa.Table],
        schema: str | StructType,
        *side_inputs: BlockResponses,
    ) -> DataFrame:
        """Apply ``block_fn(block, *arrays)`` to every block, passing one list of arrays for each of ``side_inputs``."""
        text = self._text
        widths = [responses.width for responses in side_inputs]

        def process_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from block_fn(
                        _deserialize_block(batch[row : row + 1], text)
                    ).to_batches()

        def process_with_side_inputs(messages: pa.Table) -> pa.Table:
            topics = messages["topic"].to_numpy()
            block, *side_messages = (
                messages.filter(topics == topic) for topic in range(len(widths) + 1)
            )
            return block_fn(
                _deserialize_block(block, text),
                *map(_decode_messages, side_messages, widths),
            )

        if not side_inputs:
            return self._blocks.mapInArrow(process_blocks, schema)
        sources = [self._blocks, *(responses.parcels for responses in side_inputs)]
        tagged_sources = [
            source.withColumn("topic", lit(topic))
            for topic, source in enumerate(sources)
        ]
        return (
            reduce(DataFrame.union, tagged_sources)
            .groupBy("address")
            .applyInArrow(process_with_side_inputs, schema)
        )

    def ask(
        self,
        map_fn: Callable[..., tuple[np.ndarray, Columns]],
        reduce_fn: Callable[..., Columns],
        *side_inputs: BlockResponses,
        width: int,
        blocks_per_bucket: float = 1.5,
    ) -> BlockResponses:
        """Aggregate entries by key across all blocks, and send the results back to the originating blocks.

        ``map_fn(block, *arrays)`` returns ascending 64-bit hashes, which determine the buckets, and columns of the same
        length, which are shuffled. ``reduce_fn(*columns)`` receives one bucket's entries in block order and returns
        ``width`` columns with one value per entry. Each block receives its responses in the order of its hashes.

        Every hop of the route leaves a copy of the entries on the executors' disks. To limit disk usage, buckets are
        processed in as many waves as there are hops, and each wave frees its shuffle files before the next begins.
        """
        num_buckets = self.group_count(blocks_per_bucket)
        route = Route.among(max(num_buckets, self._count), self._widest_fan)

        def send_requests(wave: int, block: Block, *arrays: Columns) -> pa.Table:
            hashes, columns = map_fn(block, *arrays)
            bucket_ids = ((hashes >> 32) * num_buckets >> 32).view(np.int64)
            wave_slice = slice(
                *bucket_ids.searchsorted(
                    np.array([wave, wave + 1]) * num_buckets // route.hops
                )
            )
            return route.post(
                Mail.to(
                    bucket_ids[wave_slice],
                    block.number,
                    [column[wave_slice] for column in columns],
                )
            )

        def reduce_bucket(messages: pa.Table) -> pa.Table:
            requests = Mail.of(messages)
            return route.post(
                Mail(
                    requests.senders,
                    requests.recipients,
                    requests.lengths,
                    reduce_fn(*requests.columns),
                )
            )

        def run_wave(wave: int) -> DataFrame:
            requests = route.forward(
                self.map(partial(send_requests, wave), MESSAGE_SCHEMA, *side_inputs)
            )
            return settle(
                route.forward(
                    requests.groupBy("address").applyInArrow(
                        reduce_bucket, MESSAGE_SCHEMA
                    )
                )
            )

        return BlockResponses(
            reduce(DataFrame.union, map(run_wave, range(route.hops))), width
        )

    def annotate(
        self,
        block_fn: Callable[..., Sequence],
        result_ddl: str,
        *side_inputs: BlockResponses,
    ) -> DataFrame:
        """Add the columns returned by ``block_fn(block, *arrays)`` to the documents. ``result_ddl`` is their schema."""
        result_schema = StructType.fromDDL(result_ddl)
        schema = self._passengers.schema_with(result_schema)

        def append_columns(block: Block, *arrays: Columns) -> pa.Table:
            return pa.table(
                [
                    *block.rows.columns[: len(schema) - len(result_schema)],
                    *block_fn(block, *arrays),
                ],
                schema.names,
            )

        return self._passengers.restore(
            self.map(append_columns, schema, *side_inputs), result_schema.names
        )


def _decode_messages(messages: pa.Table, width: int) -> Columns:
    return (
        Mail.of(messages).columns if len(messages) else [np.zeros(0, np.int64)] * width
    )


def _serialize_block(
    number: int, rows: pa.RecordBatch, text_bytes: int
) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_batch(rows)
    return build_message_batch(
        [number], [number], [text_bytes], [[sink.getvalue().to_pybytes()]]
    )


def _deserialize_block(message: pa.Table | pa.RecordBatch, text: str) -> Block:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    rows = pa.ipc.open_stream(
        message["payload"][0][0].as_buffer(), options=options
    ).read_all()
    return Block(message["address"][0].as_py(), rows, texts_from_arrow(rows[text]))
