"""Published corrections and withdrawals. Each replaces all rows of one record key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc

from claimloom.functions.aggregates import named_exprs, unsuppressed_totals
from claimloom.functions.text import WHITE_SPACE
from claimloom.operators.cleaning import flag_suppressed, normalize
from claimloom.operators.lookup import lookup_join, make_lookup
from claimloom.operators.ranking import with_position
from claimloom.schema import (
    BRAND,
    CLAIMS,
    COST,
    DRUG,
    NPI,
    RECORD_KEY,
    SUPPRESSED,
    YEAR,
)

PRECEDENCE = ("published_at", "revision_id")


def _missing_key_columns() -> Column:
    """Return the comma-separated names of a raw revision's key columns that are null or empty after cleaning."""
    key_exprs = {NPI: NPI} | {
        name: f"btrim({name}, '{WHITE_SPACE}')" for name in (BRAND, DRUG)
    }
    missing_sql = ", ".join(
        f"if({expr} <> '', NULL, '{name}')" for name, expr in key_exprs.items()
    )
    return F.expr(f"concat_ws(',', {missing_sql})")


def get_accepted_revisions(revisions: DataFrame) -> DataFrame:
    """Return the revisions with a complete record key, normalized and flagged for suppression."""
    return flag_suppressed(normalize(revisions.filter(_missing_key_columns() == "")))


def get_rejected_revisions(revisions: DataFrame) -> DataFrame:
    """Return the raw revisions with an incomplete record key, adding ``missing_key_columns``."""
    return revisions.withColumn("missing_key_columns", _missing_key_columns()).filter(
        "missing_key_columns <> ''"
    )


def get_latest_revisions(accepted: DataFrame) -> DataFrame:
    """Return the latest published revision per record key, breaking ties by highest id. Supports streaming input.

    Unlike a window, the aggregate reduces a heavily revised key's rows before the shuffle.
    """
    value_columns = [
        column
        for column in accepted.columns
        if column not in (*RECORD_KEY, *PRECEDENCE)
    ]
    latest = F.expr(
        f"max(struct({', '.join([*PRECEDENCE, *value_columns])})) AS latest"
    )
    return accepted.groupBy(*RECORD_KEY).agg(latest).selectExpr(*RECORD_KEY, "latest.*")


def revision_impact(loaded: DataFrame, revisions: DataFrame) -> DataFrame:
    """Dry-run the merge, reporting keys added, replaced and withdrawn and the change in totals per year and drug."""
    columns = (*RECORD_KEY, CLAIMS, COST, SUPPRESSED)
    latest = get_latest_revisions(
        get_accepted_revisions(revisions).select(*columns, *PRECEDENCE, "withdrawn")
    )
    lookup = make_lookup(latest.drop(*PRECEDENCE), RECORD_KEY)
    matched = lookup_join(loaded.select(*columns), lookup, "semi").groupBy(*RECORD_KEY)
    is_counted = "NOT withdrawn AND NOT is_suppressed"
    return (
        lookup.rows.join(
            matched.agg(*named_exprs(is_loaded="true"), *unsuppressed_totals()),
            list(RECORD_KEY),
            "left",
        )
        .filter("is_loaded OR NOT withdrawn")
        .groupBy(YEAR, DRUG)
        .agg(
            *named_exprs(
                keys_added="count_if(is_loaded IS NULL)",
                keys_replaced="count_if(is_loaded AND NOT withdrawn)",
                keys_withdrawn="count_if(withdrawn)",
                claims_change=f"sum(if({is_counted}, {CLAIMS}, 0) - nvl(total_claims, 0))",
                cost_change=f"cast(sum(if({is_counted}, nvl({COST}, 0), 0) - nvl(total_cost, 0)) AS decimal(28,2))",
            )
        )
    )


def revision_timeline(revisions: DataFrame) -> DataFrame:
    """Return each distinct accepted revision with its ``superseded_at`` time and ``superseded_by`` revision.

    A point-in-time lookup then needs only a filter. Successors are found by a self-join on a global row number,
    since a window would put all revisions of a key into one task.
    """
    versions = (
        get_accepted_revisions(revisions)
        .select(*RECORD_KEY, *PRECEDENCE, "withdrawn")
        .distinct()
    )
    ordered = with_position(
        versions, [asc(column) for column in (*RECORD_KEY, *PRECEDENCE)]
    )
    successors = ordered.selectExpr(
        *RECORD_KEY,
        "position - 1 AS position",
        "published_at AS superseded_at",
        "revision_id AS superseded_by",
    )
    return ordered.join(successors, [*RECORD_KEY, "position"], "left").drop("position")
