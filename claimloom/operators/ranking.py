"""Global row numbers and running totals, without moving the table to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, row_number

from claimloom.workspace import materialize


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], amount: str
) -> DataFrame:
    """Add a 1-based ``position``, and the ``running_total`` and ``grand_total`` of an integer ``amount``.

    Rows are range-partitioned and sorted by ``order_by``, which should have no ties. Each partition is processed
    independently and offset by the totals of earlier partitions. Only one count and sum per partition is collected.
    """
    # Range boundaries are sampled, so materialize the rows to give both passes the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*order_by).selectExpr(
            "*", "spark_partition_id() AS _range", f"{amount} AS _amount"
        )
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.count("*"), F.sum("_amount")).collect()
    )
    counts = {partition_id: count for partition_id, count, _ in partition_stats}
    totals = {partition_id: total for partition_id, _, total in partition_stats}

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumns(
        {
            "position": _range_offset(counts) + row_number().over(running_window),
            "running_total": _range_offset(totals)
            + F.sum("_amount").over(running_window),
            "grand_total": lit(sum(totals.values())).cast("bigint"),
        }
    ).drop("_range", "_amount")


def with_position(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number ordered by ``order_by``."""
    return with_running_total(df, order_by, "0").drop("running_total", "grand_total")


def _range_offset(totals: dict[int, int]) -> Column:
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
