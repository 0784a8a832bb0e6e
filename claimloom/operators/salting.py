"""Key salting, which mitigates skew by spreading the rows of hot keys across tasks."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod

from claimloom.functions.text import quoted
from claimloom.session import (
    get_broadcast_threshold,
    rows_per_task,
    get_shuffle_partitions,
)
from claimloom.workspace import materialize_with_metrics

# Number of salts used for every key when the hot keys are unknown.
DEFAULT_NUM_SALTS = 32

_BYTES_PER_HOT_KEY = 32


class HotKeys(NamedTuple):
    """Hashes of the keys with too many rows for one task, with the number of tasks each needs in ``_salts``."""

    rows: DataFrame
    count: int


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Count rows per key and return the materialized hot keys with their count."""
    hot_keys_df, metrics = materialize_with_metrics(
        df.groupBy(_key_hash(keys).alias("_key_hash"))
        .agg(expr(f"int(ceil(count(*) / {rows_per_task(df.sparkSession)})) AS _salts"))
        .filter("_salts > 1")
    )
    return HotKeys(hot_keys_df, metrics["row_count"])


def with_salt(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None
) -> DataFrame:
    """Add ``_salt``, one of the salt values for the row's key. If ``hot_keys`` is None, every key is salted."""
    return _with_salt_count(df, keys, hot_keys).selectExpr(
        "* EXCEPT (_lot, _salts)", "int(pmod(_lot, _salts)) AS _salt"
    )


def explode_salts(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None
) -> DataFrame:
    """Replicate each row once for every ``_salt`` that :func:`with_salt` can assign to its key."""
    salt_sql = "explode(sequence(0, _salts - 1)) AS _salt"
    return _with_salt_count(df, keys, hot_keys).selectExpr(
        "* EXCEPT (_lot, _salts)", salt_sql
    )


def repartition_salted(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key, salting hot keys to spread them across as many tasks as they need."""
    salted = with_salt(df, keys, find_hot_keys(df, keys))
    return salted.repartition(
        get_shuffle_partitions(df.sparkSession), *keys, "_salt"
    ).drop("_salt")


def _with_salt_count(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None
) -> DataFrame:
    """Add ``_salts``, the salt count for the row's key, and ``_lot``, the row hash plus its input partition id.

    The hash spreads a key confined to one partition, and the partition id spreads identical rows. Unlike a random
    number, ``_lot`` is deterministic across task retries.
    """
    if hot_keys is not None and not hot_keys.count:
        return df.selectExpr("*", "0 AS _lot", "1 AS _salts")
    hashable_columns = [
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    df = df.selectExpr(
        "*",
        f"bigint(hash({', '.join(hashable_columns)})) + spark_partition_id() AS _lot",
    )
    if hot_keys is None:
        return df.withColumn("_salts", lit(DEFAULT_NUM_SALTS))
    hashed = df.withColumn("_key_hash", _key_hash(keys))
    if hot_keys.count * _BYTES_PER_HOT_KEY <= get_broadcast_threshold(df.sparkSession):
        joined = hashed.join(broadcast(hot_keys.rows), "_key_hash", "left")
    else:
        replicated = hot_keys.rows.selectExpr(
            "*", f"explode(sequence(0L, {DEFAULT_NUM_SALTS - 1})) AS _list"
        ).hint("merge")
        joined = hashed.withColumn("_list", pmod("_lot", DEFAULT_NUM_SALTS)).join(
            replicated, ["_key_hash", "_list"], "left"
        )
    return joined.drop("_key_hash", "_list").withColumn(
        "_salts", expr("coalesce(_salts, 1)")
    )


def _key_hash(keys: Sequence[str]) -> Column:
    # Cast to string so that a join key has the same hash on both sides even if the types differ.
    return expr(
        f"xxhash64({', '.join(f'cast({quoted(key)} AS string)' for key in keys)})"
    )
