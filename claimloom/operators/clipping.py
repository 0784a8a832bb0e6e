"""Repeated trimming of values that lie far from their group's mean, until nothing more falls out.

Trimming can take dozens of steps, too many for a Spark job each. But a step only ever removes a group's lowest
and highest values. So a task is given those *tails*, as many as it can hold, and just the count, mean and
variance of the *core* between them. It takes all the steps that stay within the tails. A small group is all
tails and settles at once. A large one needs another pass only after it has lost a whole tail.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, least
from pyspark.sql.types import StructType

from claimloom.functions.aggregates import named_exprs
from claimloom.operators.lookup import lookup_join, make_lookup
from claimloom.session import rows_per_task
from claimloom.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

# A lone odd value among ten lies exactly three deviations out. Floating-point error must not drop it.
_TIE_TOLERANCE = 1e-10
_CORE_AGGREGATES = ("count", "avg", "var_pop", "min", "max")
_RESULT_FIELDS = {
    "kept": "bigint",
    "mean": "double",
    "low": "double",
    "high": "double",
    "settled": "boolean",
}


def sigma_clip(
    rows: DataFrame, keys: Sequence[str], column: str, deviations: float = 3.0
) -> DataFrame:
    """Per group: its ``size``, the number of values ``kept``, and their ``mean``, ``low`` and ``high``.

    Each step drops all values more than ``deviations`` population standard deviations from the mean of those
    that remain.
    """
    if deviations < 1:
        raise ValueError("fewer than one deviation could drop a whole group")
    values = rows.selectExpr(*keys, f"double({column}) AS value")
    reach = deviations * (1 + _TIE_TOLERANCE)
    limit = rows_per_task(rows.sparkSession)
    sizes = values.groupBy(*keys).agg(
        *named_exprs(size="count(*)", low="min(value)", high="max(value)")
    )
    large = make_lookup(sizes.filter(f"size > {limit}"), keys, unsettled="count(*)")

    small = lookup_join(values, large, "anti") if large.metrics["unsettled"] else values
    result = _run_clipping_pass(
        small.selectExpr("*", "NULL AS size", "false AS in_core"), keys, reach
    )
    while large.metrics["unsettled"]:
        remaining = lookup_join(values, large).filter("value BETWEEN low AND high")
        marked = lookup_join(
            remaining,
            make_lookup(_compute_core_intervals(remaining, keys, limit // 2), keys),
            "left",
        )
        marked = marked.selectExpr(
            "*", "(value BETWEEN core_low AND core_high) IS TRUE AS in_core"
        )
        outcome = make_lookup(
            _run_clipping_pass(marked, keys, reach),
            keys,
            unsettled="count_if(NOT settled)",
        )
        result = result.union(outcome.rows.filter("settled"))
        large = outcome.with_rows(
            outcome.rows.filter("NOT settled").select(*keys, "size", "low", "high")
        )
    return result.drop("settled")


def _compute_core_intervals(
    remaining: DataFrame, keys: Sequence[str], tail_size: int
) -> DataFrame:
    """The interval of each group that leaves at most ``tail_size`` values on either side."""
    band = "floor(4 * (ln(value - low + 1e-300) - ln(high - value + 1e-300))) AS band"
    from_below = Window.partitionBy(*keys).orderBy("band")
    from_above = Window.partitionBy(*keys).orderBy(desc("band"))
    return (
        remaining.groupBy(*keys, expr(band))
        .agg(
            *named_exprs(members="count(*)", lowest="min(value)", highest="max(value)")
        )
        .withColumn(
            "depth",
            least(F.sum("members").over(from_below), F.sum("members").over(from_above)),
        )
        .filter(f"depth > {tail_size}")
        .groupBy(*keys)
        .agg(*named_exprs(core_low="min(lowest)", core_high="max(highest)"))
    )


def _run_clipping_pass(
    marked: DataFrame, keys: Sequence[str], reach: float
) -> DataFrame:
    core = ", ".join(
        f"{figure}(if(in_core, value, NULL)) AS {figure}" for figure in _CORE_AGGREGATES
    )
    tails = "collect_list(if(in_core, NULL, value))"
    groups = marked.groupBy(*keys).agg(
        *named_exprs(
            size="nvl(max(size), count(*))", tails=tails, core=f"struct({core})"
        )
    )
    outcome = StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_FIELDS.items())
    )
    schema = StructType(groups.drop("tails", "core").schema.fields + outcome.fields)
    return groups.mapInArrow(partial(_clip_batches, reach=reach), schema)


def _clip_batches(
    batches: Iterator[pa.RecordBatch], reach: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = zip(batch["tails"], batch["core"].to_pylist())
        outcomes = [
            _clip_group(np.sort(tails.values.to_numpy()), core, reach)
            for tails, core in groups
        ]
        result = batch.drop_columns(["tails", "core"])
        for name, column in zip(_RESULT_FIELDS, zip(*outcomes)):
            result = result.append_column(name, pa.array(column))
        yield result


def _clip_group(
    tails: np.ndarray, core: dict[str, Any], reach: float
) -> tuple[int, float, float, float, bool]:
    """Step until nothing falls out, or until a step cuts into the core and so gives the next pass its bounds."""
    core_ends = [core["min"], core["max"]] if core["count"] else []
    while True:
        ends = [*tails[:1], *tails[-1:], *core_ends]
        lowest, highest = min(ends), max(ends)
        count, mean, deviation = _compute_moments(tails, core)
        distance = reach * deviation + 4 * np.spacing(abs(mean))
        low, high = max(lowest, mean - distance), min(highest, mean + distance)
        if lowest == highest or (low, high) == (lowest, highest):
            return count, mean, lowest, highest, True
        if any(not low <= end <= high for end in core_ends):
            return count, mean, low, high, False
        tails = tails[tails.searchsorted(low) : tails.searchsorted(high, side="right")]


def _compute_moments(
    tails: np.ndarray, core: dict[str, Any]
) -> tuple[int, float, float]:
    """Count, mean and standard deviation. Measuring from a central value keeps nearly equal values exact."""
    count = len(tails) + core["count"]
    centre = core["avg"] if core["count"] else tails[len(tails) // 2]
    shift = (tails - centre).sum() / count
    squares = np.square(tails - centre - shift).sum() + core["count"] * (
        (core["var_pop"] or 0.0) + shift**2
    )
    return count, centre + shift, np.sqrt(squares / count)
