"""Count the rows in the source and in candidate slices before choosing one to extract."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.extracts import run_status
from claimloom.operators.slices import FILTER_COLUMNS, Slice, compare_slices
from claimloom.sources.endpoints import Endpoint
from claimloom.sources.paged_api import (
    DEFAULT_FETCH_LIMITS,
    Pace,
    fetch_runs,
    fetch_first_records,
    create_slice_runs,
)
from claimloom.workspace import new_scratch_dir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExplorationResult:
    """Source columns, sample records, and each candidate slice's ``row_count`` in ``sizes``."""

    columns: list[str]
    sample: list[dict[str, Any]]
    sizes: DataFrame


def explore(
    source_df: DataFrame, candidates: Sequence[Slice], sample_size: int = 10
) -> ExplorationResult:
    """Explore a stored source in one scan. The total row count is reported as the slice ``* = *``."""
    sample = [row.asDict() for row in source_df.take(sample_size)]
    return _log_exploration(
        ExplorationResult(
            source_df.columns,
            sample,
            compare_slices(source_df, candidates, with_total=True),
        )
    )


def explore_api(
    spark: SparkSession,
    endpoint: Endpoint,
    candidates: Sequence[Slice],
    sample_size: int = 10,
    limits: Pace = DEFAULT_FETCH_LIMITS,
) -> ExplorationResult:
    """Explore a source directly from the API by paging through all candidate slices concurrently."""
    sample = fetch_first_records(endpoint, sample_size)
    columns = list({key: None for record in sample for key in record})
    runs_df = create_slice_runs(spark, candidates)
    status_df = run_status(
        runs_df, fetch_runs(runs_df, endpoint, new_scratch_dir(spark, "pages"), limits)
    )
    return _log_exploration(
        ExplorationResult(
            columns,
            sample,
            status_df.selectExpr(*FILTER_COLUMNS, "records_done AS row_count"),
        )
    )


def _log_exploration(result: ExplorationResult) -> ExplorationResult:
    log.info(
        "the source has %d columns: %s", len(result.columns), ", ".join(result.columns)
    )
    for record in result.sample:
        log.info("sample: %s", record)
    return result
