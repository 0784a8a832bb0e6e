"""Skew-tolerant joins between a large fact table and a smaller lookup table.

Spark's AQE skew join handling does not apply when a join input is aggregated on the same key, or when the next
step reuses the join's partitioning. Both are typical when joining rows back to their group's aggregates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from claimloom.functions.text import quoted
from claimloom.operators.salting import find_hot_keys, explode_salts, with_salt
from claimloom.session import get_broadcast_threshold
from claimloom.workspace import coalesce_by_row_count, materialize_with_metrics

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_BYTES_PER_FIELD = 16
_FILTER_WORDS = 2**20


@dataclass(frozen=True)
class Lookup:
    """A materialised table with its join keys and estimated size. ``metrics`` always includes ``row_count``."""

    rows: DataFrame
    keys: tuple[str, ...]
    size_bytes: int
    metrics: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast threshold."""
        return self.size_bytes <= get_broadcast_threshold(self.rows.sparkSession)

    def with_rows(self, rows: DataFrame) -> "Lookup":
        """Return a copy with new ``rows``, which must come from a row-wise transformation that does not add size."""
        return replace(self, rows=rows)

    def renamed(self, column_mapping: Mapping[str, str]) -> "Lookup":
        """Return a copy with its columns and join keys renamed."""
        renamed_df = self.rows.toDF(
            *[column_mapping.get(column, column) for column in self.rows.columns]
        )
        return replace(
            self,
            rows=renamed_df,
            keys=tuple(column_mapping.get(key, key) for key in self.keys),
        )


def make_lookup(rows: DataFrame, keys: Sequence[str], **metrics: str) -> Lookup:
    """Materialise ``rows`` as a lookup, computing its size and the given SQL aggregates in the same pass."""
    size_exprs = [str(_BYTES_PER_FIELD * len(rows.schema))] + [
        f"coalesce(octet_length(cast({quoted(field.name)} AS string)), 0)"
        for field in rows.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    materialized_df, metric_values = materialize_with_metrics(
        rows, size_bytes=f"sum({' + '.join(size_exprs)})", **metrics
    )
    return Lookup(
        materialized_df,
        tuple(keys),
        metric_values.pop("size_bytes") or 0,
        metric_values,
    )


def lookup_join(
    fact_df: DataFrame,
    lookup: Lookup,
    how: str = "inner",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``fact_df`` to ``lookup`` on the lookup's keys, using null-safe equality.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. A small lookup is broadcast to avoid shuffling the fact
    table. A larger one uses :func:`salted_join`; see that function for ``counted_in``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup join cannot be {how!r}")
    if lookup.is_small:
        broadcast_df = broadcast(
            coalesce_by_row_count(lookup.rows, lookup.metrics["row_count"])
        )
        return null_safe_join(fact_df, broadcast_df, lookup.keys, how)
    return salted_join(fact_df, lookup.rows, lookup.keys, how, counted_in)


def sparse_left_join(fact_df: DataFrame, lookup: Lookup) -> DataFrame:
    """Run a left :func:`lookup_join` on a large fact table with few matches, shuffling only candidate rows."""
    if lookup.is_small:
        return lookup_join(fact_df, lookup, "left")
    candidates_df, unmatched_df = split_by_bloom_filter(
        fact_df, lookup.rows, lookup.keys
    )
    return lookup_join(candidates_df, lookup, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches in ``lookup_df`` and definite non-matches.

    The ``keys`` must have the same types on both sides. The lookup keys are hashed into a fixed-size Bloom filter that
    can be broadcast regardless of key count. The false positive rate is about 1.5% per million lookup keys.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    word_index = expr(f"pmod(shiftright({key_hash}, 6), {_FILTER_WORDS})")
    bit_mask = expr(f"shiftleft(1L, int({key_hash} & 63))")
    bloom_filter_df = broadcast(
        lookup_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )
    might_match = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )
    return rows.join(bloom_filter_df, might_match, "semi"), rows.join(
        bloom_filter_df, might_match, "anti"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    right_key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in right_key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_key_aliases), expr(condition), how
    ).drop(*right_key_aliases.values())


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Run a sort-merge join, salting hot keys to spread their fact rows across tasks.

    Hot key detection scans ``fact_df``. Pass ``counted_in`` to scan a cheaper DataFrame with the same keys instead.
    """
    # Key frequencies in a stream cannot be computed up front, so salt every key.
    hot_keys = (
        None
        if fact_df.isStreaming
        else find_hot_keys(fact_df if counted_in is None else counted_in, keys)
    )
    if hot_keys is not None and not hot_keys.count:
        return null_safe_join(fact_df, lookup_df.hint("merge"), keys, how)
    replicated_df = explode_salts(lookup_df, keys, hot_keys).hint("merge")
    return null_safe_join(
        with_salt(fact_df, keys, hot_keys), replicated_df, [*keys, "_salt"], how
    ).drop("_salt")
