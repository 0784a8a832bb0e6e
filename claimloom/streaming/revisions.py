"""Streaming jobs for record corrections and withdrawals.

Each job stores its tables and checkpoints in ``output_dir``, processes all available input, and returns the
current contents of its main table.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, window

from claimloom.functions.aggregates import named_exprs
from claimloom.functions.numbers import cost_per_claim, exceeds, parse_count
from claimloom.operators.cleaning import normalize
from claimloom.operators.filters import filter_priced, filter_unsuppressed
from claimloom.operators.lookup import lookup_join, make_lookup
from claimloom.operators.revisions import (
    PRECEDENCE,
    get_accepted_revisions,
    get_latest_revisions,
    get_rejected_revisions,
)
from claimloom.schema import (
    CLAIMS,
    CLEAN_RECORDS,
    COST,
    NPI,
    PRODUCT_YEAR,
    RECORD_KEY,
    STATE,
    SUPPRESSED,
    YEAR,
)
from claimloom.sinks.bucketed import BucketedTable
from claimloom.streaming.runner import StreamSpec, run_available_now
from claimloom.streaming.state import add_to_totals, deduplicate_stream
from claimloom.streaming.tables import DELETED, AppendTable, UpsertTable

_BEFORE_FIRST_BATCH = -1


def upsert_revisions(revisions: DataFrame, output_dir: str) -> DataFrame:
    """Upsert each revised record's latest version into ``current``. Revisions without a key go to ``quarantine``.

    Withdrawals are retained in the streaming state, so a late-arriving older revision cannot restore a deleted record.
    """
    spark = revisions.sparkSession
    changes = get_latest_revisions(
        get_accepted_revisions(revisions).drop("received_at")
    ).selectExpr(
        *CLEAN_RECORDS.names, "revision_id", "published_at", f"withdrawn AS {DELETED}"
    )
    rejected = get_rejected_revisions(revisions)

    current = UpsertTable(
        spark, f"{output_dir}/current", RECORD_KEY, changes.drop(DELETED).schema
    )
    quarantine = UpsertTable(
        spark, f"{output_dir}/quarantine", ["revision_id"], rejected.schema
    )
    run_available_now(
        output_dir,
        StreamSpec("current", changes, current.upsert),
        StreamSpec(
            "quarantine",
            rejected,
            lambda batch_df, batch_id: quarantine.upsert(batch_df.distinct(), batch_id),
        ),
    )
    return current.read()


def track_cost_by_state(
    revisions: DataFrame, loaded: DataFrame, output_dir: str
) -> DataFrame:
    """Maintain ``totals`` by year and state as revisions replace, move or withdraw the ``loaded`` records.

    Totals are updated incrementally. For each revised key, the previous contribution (its loaded rows at first, then
    its ``applied`` revision) is subtracted and the new version is added. The first call stores the required columns
    of ``loaded`` bucketed by key, so each micro-batch reads only the buckets containing revised keys.
    """
    spark = revisions.sparkSession
    columns = (*RECORD_KEY, STATE, CLAIMS, COST, SUPPRESSED)
    base_table = BucketedTable.open(
        f"{output_dir}/loaded", RECORD_KEY, filter_unsuppressed(loaded).select(*columns)
    )
    latest_revisions = get_latest_revisions(
        get_accepted_revisions(revisions).select(*columns, *PRECEDENCE, "withdrawn")
    )
    applied = UpsertTable(
        spark, f"{output_dir}/applied", RECORD_KEY, latest_revisions.schema
    )
    totals = UpsertTable(
        spark, f"{output_dir}/totals", [YEAR, STATE], _signed_deltas(loaded, 1).schema
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        new_revisions = make_lookup(batch_df, RECORD_KEY)
        bucket_rows = base_table.read(base_table.parts_of(new_revisions.rows))
        previous_revisions = make_lookup(
            applied.read(before=batch_id, only=new_revisions), RECORD_KEY
        )
        replaced_base_rows = lookup_join(
            lookup_join(bucket_rows, new_revisions, "semi"), previous_revisions, "anti"
        )
        increments = (
            _signed_deltas(new_revisions.rows.filter("NOT withdrawn"), 1)
            .union(_signed_deltas(previous_revisions.rows.filter("NOT withdrawn"), -1))
            .union(_signed_deltas(replaced_base_rows, -1))
        )
        add_to_totals(totals, increments, batch_id)
        applied.upsert(new_revisions.rows, batch_id)

    if totals.is_new():
        add_to_totals(totals, _signed_deltas(base_table.read(), 1), _BEFORE_FIRST_BATCH)
    run_available_now(output_dir, StreamSpec("totals", latest_revisions, update_totals))
    sums = named_exprs(
        total_claims="if(claim_values > 0, claims, NULL)",
        total_cost="if(cost_values > 0, cost, NULL)",
    )
    return (
        totals.read()
        .filter("num_records > 0")
        .select(YEAR, STATE, "num_records", *sums)
    )


def _signed_deltas(records: DataFrame, sign: int) -> DataFrame:
    """Return the records' signed deltas to the totals. Non-null counts distinguish a zero sum from a null one."""
    return filter_unsuppressed(records).selectExpr(
        YEAR,
        STATE,
        f"{sign}L AS num_records",
        f"{sign} * {CLAIMS} AS claims",
        f"if({CLAIMS} IS NULL, 0L, {sign}) AS claim_values",
        f"cast({sign} * {COST} AS decimal(28,2)) AS cost",
        f"if({COST} IS NULL, 0L, {sign}) AS cost_values",
    )


def monitor_revisions(revisions: DataFrame, output_dir: str) -> DataFrame:
    """Maintain ``weekly``: total, withdrawn, suppressed and late revision counts by state and 7-day sliding window."""
    events = revisions.select(
        "revision_id",
        "published_at",
        STATE,
        "withdrawn",
        isnull(parse_count(CLAIMS)).alias(SUPPRESSED),
        *named_exprs(
            is_late="unix_micros(received_at) - unix_micros(published_at) > 3600 * 1000000L"
        ),
    )
    increments = deduplicate_stream(events).select(
        window("published_at", "7 days", "1 day")["start"].alias("window_start"),
        STATE,
        *named_exprs(
            revisions="1L",
            withdrawals="bigint(withdrawn)",
            suppressed="bigint(is_suppressed AND NOT withdrawn)",
            late="bigint(is_late)",
        ),
    )
    weekly = UpsertTable(
        revisions.sparkSession,
        f"{output_dir}/weekly",
        ["window_start", STATE],
        increments.schema,
    )
    run_available_now(
        output_dir, StreamSpec("weekly", increments, partial(add_to_totals, weekly))
    )
    return weekly.read()


def raise_price_alerts(
    revisions: DataFrame, loaded: DataFrame, output_dir: str, factor: float = 3.0
) -> DataFrame:
    """Append corrections to ``alerts`` when their cost per claim exceeds ``factor`` times the product's baseline.

    Baselines are computed from ``loaded``. Deduplication runs after the filter, so the state store tracks only alerts.
    """
    baselines = (
        filter_priced(loaded)
        .dropna(subset=list(PRODUCT_YEAR))
        .groupBy(*PRODUCT_YEAR)
        .agg(cost_per_claim(f"sum({COST})", f"sum({CLAIMS})").alias("baseline"))
    )
    id_columns = ("revision_id", "published_at", NPI, *PRODUCT_YEAR)
    corrections = normalize(
        revisions.filter("NOT withdrawn").select(*id_columns, CLAIMS, COST)
    )
    rates = corrections.select(
        *id_columns,
        cost_per_claim(claims=f"greatest({CLAIMS}, 0)").alias("cost_per_claim"),
    )
    outliers = lookup_join(rates, make_lookup(baselines, PRODUCT_YEAR)).filter(
        exceeds("cost_per_claim", f"{factor} * baseline")
    )

    alerts = AppendTable(
        revisions.sparkSession, f"{output_dir}/alerts", outliers.schema
    )
    run_available_now(
        output_dir, StreamSpec("alerts", deduplicate_stream(outliers), alerts.append)
    )
    return alerts.read()
