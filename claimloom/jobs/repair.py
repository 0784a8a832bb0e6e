"""Repair a warehouse table by reloading only the year and state partitions that differ from the extract."""

from pyspark.sql import DataFrame

from claimloom.errors import ReconciliationError
from claimloom.functions.aggregates import named_exprs
from claimloom.functions.text import partition_token
from claimloom.operators.lookup import lookup_join, make_lookup, null_safe_join
from claimloom.operators.reconcile import count_row_occurrences
from claimloom.schema import STATE, YEAR
from claimloom.sinks.partitioned import PartitionedTable
from claimloom.workspace import materialize_with_metrics

GROUP_KEYS = (YEAR, STATE)
PARTITION_COLUMNS = ("state_folder", YEAR)

_MISMATCHED_GROUP_COUNT = "count_if(action <> 'kept')"


def repair_table(source: DataFrame, initial: DataFrame, table_path: str) -> DataFrame:
    """Update the table to match ``source`` exactly, creating it from ``initial`` first if it does not exist.

    The table is partitioned by state and year, and only mismatched partitions are rewritten. Returns each group's
    ``action`` and its row counts before and after. Raises ``ReconciliationError`` if any mismatch remains.
    """
    table = PartitionedTable.open(
        table_path, PARTITION_COLUMNS, _with_partition_column(initial), clustered=True
    )
    plan = make_lookup(
        _compare_groups(source, table.read()),
        GROUP_KEYS,
        faulty=_MISMATCHED_GROUP_COUNT,
    )
    comparison_df = plan.rows

    if plan.metrics["faulty"]:
        reload_df = lookup_join(
            source, plan.with_rows(plan.rows.filter("action <> 'kept'")), "semi"
        )
        stale_partitions = plan.rows.filter("action = 'removed'").select(
            partition_token(STATE), YEAR
        )
        table.replace(
            _with_partition_column(reload_df),
            emptied=map(tuple, stale_partitions.toLocalIterator()),
        )
        comparison_df, metrics = materialize_with_metrics(
            _compare_groups(source, table.read()), faulty=_MISMATCHED_GROUP_COUNT
        )
        if metrics["faulty"]:
            raise ReconciliationError(
                f"{metrics['faulty']} groups of {table_path} still differ from the extract"
            )

    before_df = plan.rows.withColumnRenamed("table_rows", "rows_before")
    after_df = comparison_df.selectExpr(*GROUP_KEYS, "table_rows AS rows_after")
    return null_safe_join(before_df, after_df, GROUP_KEYS, "left").fillna(
        0, ["rows_after"]
    )


def _compare_groups(source: DataFrame, target: DataFrame) -> DataFrame:
    action = """
        CASE WHEN sum(target_copies) = 0 THEN 'added'
             WHEN sum(source_copies) = 0 THEN 'removed'
             WHEN every(source_copies = target_copies) THEN 'kept'
             ELSE 'replaced'
        END"""
    return (
        count_row_occurrences(source, target)
        .groupBy(*GROUP_KEYS)
        .agg(*named_exprs(action=action, table_rows="sum(target_copies)"))
    )


def _with_partition_column(records: DataFrame) -> DataFrame:
    return records.withColumn("state_folder", partition_token(STATE))
