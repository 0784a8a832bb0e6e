"""Exact percentiles per group, for groups of any size.

Spark's ``percentile`` gathers a group's values in one task. Here a histogram per group shows which
*cells* of values hold the wanted ranks, and only those cells are split further, until each holds one value.
Only counts are shuffled. Two passes are enough unless a cell is too large for one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from claimloom.functions.aggregates import named_exprs
from claimloom.operators.lookup import lookup_join, make_lookup
from claimloom.session import rows_per_task

_BINS_PER_LOG_UNIT = 64
_SPLITS_PER_BIN = 256


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: Mapping[str, float],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Per group: ``num_values``, the sum of each column in ``sums``, and one column per named fraction.

    ``column`` must be finite and not null. A percentile lies at place ``fraction * (n - 1)`` of the sorted
    values, counted from 0, with linear interpolation between neighbours.
    """
    band = (
        f"floor(signum({column}) * log1p(abs({column})) * {_BINS_PER_LOG_UNIT}) AS band"
    )
    values = rows.selectExpr(*keys, *sums, f"double({column}) AS value", band)
    group_figures = ["num_values", *sums]
    is_wanted = _contains_target_rank(fractions)

    group = Window.partitionBy(*keys)
    cells = (
        values.groupBy(*keys, "band")
        .agg(
            *_bin_aggregates(), *named_exprs(**{name: f"sum({name})" for name in sums})
        )
        .withColumns(
            {
                "first_rank": F.sum("size").over(group.orderBy("band")) - col("size"),
                "num_values": F.sum("size").over(group),
                **{name: F.sum(name).over(group) for name in sums},
            }
        )
        .filter(is_wanted)
    )

    limit = rows_per_task(rows.sparkSession)
    while True:
        wanted = make_lookup(
            cells, [*keys, "band"], largest="max(if(low < high, size, 0))"
        )
        inside = lookup_join(values.drop(*sums), wanted).filter(
            "value BETWEEN low AND high"
        )
        cells = _split_bins(inside, [*keys, *group_figures], limit).filter(is_wanted)
        if (wanted.metrics["largest"] or 0) <= limit:
            break

    percentiles = {
        name: _interpolated_sql(fraction) for name, fraction in fractions.items()
    }
    return cells.groupBy(*keys, *group_figures).agg(*named_exprs(**percentiles))


def _bin_aggregates() -> list[Column]:
    return named_exprs(size="count(*)", low="min(value)", high="max(value)")


def _split_bins(inside: DataFrame, group: Sequence[str], limit: int) -> DataFrame:
    """Split small cells into single values, and large ones into parts of equal width."""
    part = f"if(size <= {limit} OR low = high, value, floor((value - low) / (high - low) * {_SPLITS_PER_BIN}))"
    cell = Window.partitionBy(*group, "first_rank").orderBy("low")
    return (
        inside.groupBy(*group, "band", "first_rank", expr(f"{part} AS part"))
        .agg(*_bin_aggregates())
        .withColumn("first_rank", expr("first_rank - size") + F.sum("size").over(cell))
        .drop("part")
    )


def _fractional_rank_sql(fraction: float) -> str:
    return f"({float(fraction)!r}D * (num_values - 1))"


def _contains_rank_sql(rank: str) -> str:
    return f"{rank} BETWEEN first_rank AND first_rank + size - 1"


def _contains_target_rank(fractions: Mapping[str, float]) -> Column:
    ranks = [
        f"{side}{_fractional_rank_sql(fraction)}"
        for fraction in fractions.values()
        for side in ("floor", "ceil")
    ]
    return expr(" OR ".join(map(_contains_rank_sql, ranks)))


def _interpolated_sql(fraction: float) -> str:
    place = _fractional_rank_sql(fraction)
    below, above = (
        f"max(if({_contains_rank_sql(side + place)}, low, NULL))"
        for side in ("floor", "ceil")
    )
    return f"{below} + ({above} - {below}) * ({place} - floor{place})"
