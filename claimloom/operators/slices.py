"""Slices of the raw source: the records that match an equality filter on one field.

As in the API, the filter is applied before cleaning, so it is sensitive to case and whitespace.
"""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
)

from claimloom.errors import EmptyExtractError
from claimloom.functions.aggregates import named_exprs
from claimloom.functions.text import quoted, normalize_name
from claimloom.operators.lookup import lookup_join, make_lookup
from claimloom.schema import (
    DESCRIPTIVE_FIELDS,
    DRUG,
    NPI,
    RECORD_FIELDS,
    SPECIALTY,
    STATE,
)

FILTER_COLUMNS = ("filter_field", "filter_value")


@dataclass(frozen=True)
class Slice:
    """The raw records whose ``field`` equals ``value``."""

    field: str
    value: str

    def __str__(self) -> str:
        return f"{self.field} = {self.value!r}"

    def matches(self, records: DataFrame) -> Column:
        """Return the slice's filter predicate, which is always false if ``records`` lacks the field."""
        return (
            col(quoted(self.field)) == self.value
            if self.field in records.columns
            else lit(False)
        )

    @property
    def name(self) -> str:
        """The lowercased value as a file name. Names that need sanitizing get a hash suffix to avoid collisions."""
        lowered = self.value.lower()
        slug = re.sub(r"[^a-z0-9]+", "_", lowered).strip("_")[:60] or "slice"
        return (
            slug
            if slug == lowered
            else f"{slug}-{hashlib.sha256(lowered.encode()).hexdigest()[:12]}"
        )


def filter_slice(records: DataFrame, target_slice: Slice) -> DataFrame:
    """Filter the records to one slice. The predicate is pushed down to the scan."""
    return records.filter(target_slice.matches(records))


def require_non_empty(records: DataFrame, origin: object) -> DataFrame:
    """Return ``records`` unchanged, or raise ``EmptyExtractError`` naming ``origin`` if there are none."""
    if records.isEmpty():
        raise EmptyExtractError(f"no records for {origin}")
    return records


def compare_slices(
    records: DataFrame, candidates: Sequence[Slice], with_total: bool = False
) -> DataFrame:
    """Count each candidate's rows in a single scan. ``with_total`` adds the total as the slice ``* = *``."""
    counts = {Slice("*", "*"): F.count("*")} if with_total else {}
    counts |= {
        candidate: count_if(candidate.matches(records)) for candidate in candidates
    }
    sizes = [
        struct(
            lit(candidate.field).alias("filter_field"),
            lit(candidate.value).alias("filter_value"),
            count.alias("row_count"),
        )
        for candidate, count in counts.items()
    ]
    return records.agg(array(*sizes).alias("sizes")).select(inline("sizes"))


def _explode_filters(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Emit each record once per non-null field, adding the matching ``filter_field`` and ``filter_value``."""
    stack_args = ", ".join(f"'{field}', {field}" for field in fields)
    unpivoted = records.selectExpr(
        "*", f"stack({len(fields)}, {stack_args}) AS (filter_field, filter_value)"
    )
    return unpivoted.filter("filter_value IS NOT NULL")


def join_slices(
    records: DataFrame, slices: DataFrame, also_on: Sequence[str] = ()
) -> DataFrame:
    """Join each record to every row of ``slices`` that it matches.

    This is a single equi-join regardless of the number of slices. A null filter value or an unknown field name
    matches nothing.
    """
    valid_slices = slices.filter(
        col("filter_field").isin(*RECORD_FIELDS) & isnotnull("filter_value")
    )
    filters = make_lookup(
        valid_slices,
        [*FILTER_COLUMNS, *also_on],
        fields="concat_ws(',', collect_set(filter_field))",
    )
    fields = sorted((filters.metrics["fields"] or DRUG).split(","))
    return lookup_join(_explode_filters(records, fields), filters)


def slice_size_catalog(
    records: DataFrame, fields: Sequence[str] = (DRUG, SPECIALTY, STATE)
) -> DataFrame:
    """List every slice on ``fields`` with its size and the count of rows that match only after name normalization."""
    name_window = Window.partitionBy("filter_field", normalize_name("filter_value"))
    return (
        _explode_filters(records, fields)
        .groupBy(*FILTER_COLUMNS)
        .agg(*named_exprs(row_count="count(*)", prescribers=f"count(DISTINCT {NPI})"))
        .withColumn(
            "missed_rows", F.sum("row_count").over(name_window) - col("row_count")
        )
    )


def heavy_slices(
    records: DataFrame,
    fields: Sequence[str] = DESCRIPTIVE_FIELDS,
    min_share: float = 0.01,
) -> DataFrame:
    """Return the slices that contain at least ``min_share`` of the rows.

    A fixed-size frequent-items sketch per field identifies the only values that can qualify. Only those are
    counted, which avoids shuffling every distinct value of high-cardinality fields such as ids and surnames.
    """
    frequent_items = records.stat.freqItems(list(fields), support=min_share)
    stack_args = ", ".join(f"'{field}', {field}_freqItems" for field in fields)
    candidates = frequent_items.selectExpr(
        f"stack({len(fields)}, {stack_args}) AS (filter_field, items)"
    ).select("filter_field", explode("items").alias("filter_value"))
    total_rows = records.agg(F.count("*")).scalar()
    return (
        lookup_join(
            _explode_filters(records, fields).select(*FILTER_COLUMNS),
            make_lookup(candidates, FILTER_COLUMNS),
            "semi",
        )
        .groupBy(*FILTER_COLUMNS)
        .agg(F.count("*").alias("approx_rows"))
        .filter(col("approx_rows") / total_rows >= min_share)
    )
