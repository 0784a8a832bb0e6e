"""Load the cleaned source and quarantine records that violate its consistency rules."""

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimloom.errors import ReconciliationError
from claimloom.operators.cleaning import clean
from claimloom.operators.rules import with_rule_violations
from claimloom.sinks.parquet import write_and_read
from claimloom.workspace import observe_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuarantineLoadResult:
    """The warehouse ``table`` and the ``quarantine`` with its ``reasons`` column, both read back from storage."""

    table: DataFrame
    quarantine: DataFrame


def load_with_quarantine(source: DataFrame, output_dir: str) -> QuarantineLoadResult:
    """Overwrite the table at ``output_dir/verdict=loaded`` and the quarantine at ``output_dir/verdict=held``.

    A single write produces both partitions, so the source is cleaned once and both always come from the same run.
    Raises ``ReconciliationError`` if the stored row count differs from the cleaned row count.
    """
    verdict_expr = "if(reasons = '', 'loaded', 'held') AS verdict"
    validated_df, observation = observe_metrics(
        with_rule_violations(clean(source)).selectExpr("*", verdict_expr)
    )
    stored_df = write_and_read(validated_df, output_dir, ["verdict"])

    counts = Counter(dict(stored_df.groupBy("verdict").count().collect()))
    if counts.total() != observation.get["row_count"]:
        raise ReconciliationError(
            f"{counts.total()} rows are stored where {observation.get['row_count']} were cleaned"
        )
    log.info("loaded %d rows and held back %d", counts["loaded"], counts["held"])
    return QuarantineLoadResult(
        table=stored_df.filter("verdict = 'loaded'").drop("verdict", "reasons"),
        quarantine=stored_df.filter("verdict = 'held'").drop("verdict"),
    )
