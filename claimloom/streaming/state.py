"""Stateful helpers for results that are independent of duplicates, arrival order and batch boundaries."""

from pyspark.sql import DataFrame

from claimloom.functions.aggregates import named_exprs
from claimloom.functions.text import fingerprint_sql, quoted
from claimloom.operators.salting import DEFAULT_NUM_SALTS
from claimloom.streaming.tables import UpsertTable


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    The state stores 16-byte digests instead of full rows. Rows are first deduplicated on a salted key to avoid skew,
    so the copies of a heavily duplicated row are not all shuffled to one task.
    """
    value_exprs = [
        f"unix_micros({quoted(name)})" if dtype == "timestamp" else quoted(name)
        for name, dtype in stream.dtypes
    ]
    keys = named_exprs(
        _digest=f"substring({fingerprint_sql(value_exprs)}, 1, 16)",
        _salt=f"spark_partition_id() % {DEFAULT_NUM_SALTS}",
    )
    distinct_per_salt = stream.select("*", *keys).dropDuplicates(["_digest", "_salt"])
    return distinct_per_salt.dropDuplicates(["_digest"]).drop("_digest", "_salt")


def add_to_totals(totals: UpsertTable, increments: DataFrame, batch_id: int) -> None:
    """Add ``increments`` to the stored totals by key. Replays are idempotent, as they start from pre-batch totals."""
    sum_exprs = {
        field.name: f"cast(sum({field.name}) AS {field.dataType.simpleString()})"
        for field in totals.schema
        if field.name not in totals.keys
    }
    updated_totals = (
        increments.selectExpr("*", "true AS _changed")
        .unionByName(totals.read(before=batch_id), allowMissingColumns=True)
        .groupBy(*totals.keys)
        .agg(*named_exprs(**sum_exprs, _changed="max(_changed)"))
        .filter("_changed")
    )
    totals.upsert(updated_totals.drop("_changed"), batch_id)
