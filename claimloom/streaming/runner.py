"""Run streaming queries until all available input is processed."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from claimloom.session import session_settings

# Late rows must not be dropped, so state cannot expire. RocksDB stores it on disk and checkpoints only changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamSpec:
    """A named stream and its ``foreachBatch`` handler, which receives the new and updated rows and the batch id."""

    name: str
    stream: DataFrame
    write_batch: Callable[[DataFrame, int], None]


def run_available_now(output_dir: str, *specs: StreamSpec) -> None:
    """Process all input that arrived since the last checkpoints in ``output_dir``, then stop.

    Call this on a schedule to keep tables up to date. Unlike a long-running query, each call reloads the
    lookup tables.
    """
    spark, queries = specs[0].stream.sparkSession, []
    try:
        # A query copies the session config on start. Settings made by the caller take precedence.
        with _QUERY_START_LOCK, session_settings(spark, _missing_state_settings(spark)):
            for spec in specs:
                writer = spec.stream.writeStream.outputMode("update").foreachBatch(
                    spec.write_batch
                )
                checkpoint_dir = f"{output_dir}/checkpoints/{spec.name}"
                queries.append(
                    writer.trigger(availableNow=True).start(
                        checkpointLocation=checkpoint_dir
                    )
                )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _missing_state_settings(spark: SparkSession) -> dict[str, str]:
    return {
        key: value
        for key, value in _STATE_STORE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
