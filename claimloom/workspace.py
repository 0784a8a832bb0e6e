"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from claimloom import files
from claimloom.errors import JobError
from claimloom.session import rows_per_task

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MAX_SIZE_ESTIMATE_BITS = 256


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir
        and not current_dir.startswith(files.qualify_path(spark, configured_dir))
    ):
        sc.setCheckpointDir(configured_dir or create_local_dir(sc.master))
        return sc.getCheckpointDir()
    return current_dir


def create_local_dir(master: str) -> str:
    """Create a temporary directory for a local-mode session. It is removed when Python exits."""
    if not master.startswith("local"):
        raise JobError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor of {master} can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="claimloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """Return an unused path in the shared directory. Its contents are retained until the application exits."""
    return f"{files.create_temp_dir(spark, get_shared_dir(spark))}/{name}"


def observe_metrics(rows: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes ``row_count`` and the given SQL aggregates during the next action.

    Run the action directly on the result. Spark counts retried tasks exactly once only in a job's final stage, so
    metrics observed upstream of a shuffle can be overcounted after an executor is lost.
    """
    observation = Observation()
    columns = [
        expr(f"{sql} AS {name}")
        for name, sql in {"row_count": "count(*)", **metrics}.items()
    ]
    return rows.observe(observation, *columns), observation


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    spark = rows.sparkSession
    get_shared_dir(spark)
    checkpointed = rows.checkpoint()
    # A checkpoint keeps its plan's size estimate, and joins multiply estimates. In a loop the digit count grows
    # exponentially until planning takes longer than execution, so discard oversized estimates.
    if (
        checkpointed._jdf.queryExecution().analyzed().stats().sizeInBytes().bit_length()
        > _MAX_SIZE_ESTIMATE_BITS
    ):
        return DataFrame(
            spark._jsparkSession.createDataFrame(
                checkpointed._jdf.rdd(), checkpointed._jdf.schema()
            ),
            spark,
        )
    return checkpointed


def materialize_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Call :func:`materialize`, computing ``row_count`` and the given SQL aggregates in the same pass."""
    observed, observation = observe_metrics(rows, **metrics)
    return materialize(observed), observation.get


def coalesce_by_row_count(rows: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce a DataFrame known to have at most ``max_rows`` rows, targeting at least one partition per core."""
    spark = rows.sparkSession
    return rows.coalesce(
        max(spark.sparkContext.defaultParallelism, max_rows // rows_per_task(spark) + 1)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks in one do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
