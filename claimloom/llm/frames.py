"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from claimloom.llm.arrays import lengths_to_bounds
from claimloom.session import session_settings
from claimloom.workspace import materialize

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files, which are no longer needed."""
    with session_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows.select("*"))


class PassthroughColumns:
    """Aliases the input columns by position so they cannot collide with an operator's intermediate columns."""

    def __init__(self, rows: DataFrame) -> None:
        self._names = {f"_{index}": name for index, name in enumerate(rows.columns)}
        self.rows = rows.toDF(*self._names)

    def alias_of(self, name: str) -> str:
        """Return the internal alias of an input column."""
        for alias, original in self._names.items():
            if original == name:
                return alias
        raise ValueError(
            f"there is no column {name!r} among {list(self._names.values())}"
        )

    def consume(self, name: str) -> str:
        """Return a column's alias and exclude the column from the output."""
        alias = self.alias_of(name)
        del self._names[alias]
        return alias

    def schema_with(self, result_schema: StructType) -> StructType:
        """Return the schema of the passthrough columns followed by ``result_schema``."""
        return StructType(
            [*(self.rows.schema[alias] for alias in self._names), *result_schema]
        )

    def restore(self, rows: DataFrame, result_cols: Sequence[str]) -> DataFrame:
        """Restore the original column names and append ``result_cols``, replacing input columns of the same name."""
        result_names = {name.lower() for name in result_cols}
        restored = [
            col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in result_names
        ]
        return rows.select(*restored, *result_cols)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    column: str,
    target_bytes: int,
    row_overhead: int = 64,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes`` of ``column``, adding ``row_overhead`` bytes per row.

    The column holds either texts or their sizes. A batch ends with the row that reaches the target, so large rows are
    never split. Unused Arrow memory is released to the OS between batches, since workers are reused across tasks.
    """
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        sizes = (
            batch[column]
            if pa.types.is_integer(batch[column].type)
            else pc.binary_length(batch[column])
        )
        offsets = lengths_to_bounds(sizes.fill_null(0).to_numpy() + row_overhead)
        start = 0
        while (
            end := np.searchsorted(offsets, offsets[start] + remaining_bytes)
        ) <= len(batch):
            yield pa.concat_batches([*pending, batch[start:end]])
            pending = []
            remaining_bytes = target_bytes
            start = end
            pa.default_memory_pool().release_unused()
        if start < len(batch):
            pending.append(batch[start:])
            remaining_bytes -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)


def annotate_texts(
    docs: DataFrame,
    text: str,
    compute: Callable[[pa.Array], Sequence],
    result_ddl: str,
    batch_bytes: int,
    row_overhead: int,
) -> DataFrame:
    """Apply ``compute`` to size-bounded batches of texts and append its output columns, declared by ``result_ddl``."""
    passthrough = PassthroughColumns(docs)
    result_schema = StructType.fromDDL(result_ddl)
    text_col = passthrough.alias_of(text)
    schema = passthrough.schema_with(result_schema)

    def annotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, text_col, batch_bytes, row_overhead):
            yield pa.record_batch(
                [*batch.columns, *compute(batch[text_col])], schema.names
            )

    return passthrough.restore(
        passthrough.rows.mapInArrow(annotate, schema), result_schema.names
    )
