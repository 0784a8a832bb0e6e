"""Extract, clean and write multiple slices in one run."""

import logging

from pyspark.sql import DataFrame

from claimloom.functions.aggregates import named_exprs, unsuppressed_totals
from claimloom.operators.cleaning import clean
from claimloom.operators.slices import FILTER_COLUMNS, join_slices
from claimloom.sinks.parquet import write_and_read
from claimloom.workspace import materialize_with_metrics

log = logging.getLogger(__name__)


def fan_out_slices(
    source_df: DataFrame, slices_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write each non-empty slice to ``output_dir/slice_id=<id>``, and return row counts and totals for every slice.

    Partitioning by ID keeps filter values from causing path collisions or traversal. A rerun overwrites all partitions.
    """
    matched_df = join_slices(
        source_df, slices_df.select("slice_id", *FILTER_COLUMNS)
    ).drop(*FILTER_COLUMNS)
    written_df = write_and_read(clean(matched_df), output_dir, ["slice_id"])

    summary_df, metrics = materialize_with_metrics(
        slices_df.select("slice_id", *FILTER_COLUMNS)
        .join(
            matched_df.groupBy("slice_id").agg(*named_exprs(raw_rows="count(*)")),
            "slice_id",
            "left",
        )
        .join(
            written_df.groupBy("slice_id").agg(
                *named_exprs(clean_rows="count(*)"), *unsuppressed_totals()
            ),
            "slice_id",
            "left",
        )
        .fillna(0, ["raw_rows", "clean_rows", "suppressed_rows"]),
        empty="count_if(raw_rows = 0)",
    )
    if metrics["empty"]:
        log.warning(
            "%d slices are empty; the result shows them with no raw rows",
            metrics["empty"],
        )
    return summary_df
