"""Deterministic stratified sampling with an exact sample size per stratum."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, row_number

from claimloom.functions.aggregates import named_exprs
from claimloom.functions.text import fingerprint_sql, quoted
from claimloom.operators.lookup import lookup_join, make_lookup, null_safe_join
from claimloom.session import rows_per_task
from claimloom.workspace import materialize, materialize_with_metrics

# The accept and reject thresholds fail for a stratum with probability below exp(-_OVERSAMPLING_MARGIN).
_OVERSAMPLING_MARGIN = 60

_SAMPLE_CHUNK_SIZE = 100_000


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` rows from each stratum of size ``n``, adding ``stratum_rows`` and ``weight``.

    Every row, including each duplicate, gets its own sample key from a hash of its content, and the lowest keys
    are selected. The sample is therefore independent of row order and partitioning. As in Meng's scalable
    sampling (2013), keys below one threshold are accepted outright and keys above another are rejected.
    Only the waitlist in between, about ``sqrt(n)`` rows, has to be sorted. Sampling runs on row digests, and
    full rows are fetched only for the selected digests.
    """
    columns = [quoted(column) for column in df.columns]
    quotas = (
        df.groupBy(*strata)
        .agg(
            *named_exprs(
                stratum_rows="count(*)",
                _quota=f"(count(*) + {one_in - 1}) DIV {one_in}",
            )
        )
        .selectExpr(
            "*",
            f"{_OVERSAMPLING_MARGIN} + sqrt({_OVERSAMPLING_MARGIN} * ({_OVERSAMPLING_MARGIN} + 2 * _quota)) AS _margin",
        )
    )
    hashed = df.selectExpr(
        "*", f"substring({fingerprint_sql(columns)}, 1, 16) AS _digest"
    )
    digest_counts = hashed.groupBy(*strata, "_digest").agg(count("*").alias("_copies"))
    candidates = _assign_sample_keys(
        lookup_join(digest_counts, make_lookup(quotas, strata)), seed
    )

    is_accepted = expr("_lot < _quota - _margin")
    remaining_quotas = candidates.groupBy(*strata).agg(
        (F.max("_quota") - count_if(is_accepted)).alias("_places_left")
    )
    rank_window = Window.partitionBy(*strata).orderBy("_lot", "_digest")
    waitlist = candidates.filter(~is_accepted).withColumn(
        "_place", row_number().over(rank_window)
    )
    waitlist_accepted = null_safe_join(waitlist, remaining_quotas, strata).filter(
        "_place <= _places_left"
    )

    sample_exprs = ["_digest", "stratum_rows", "stratum_rows / _quota AS weight"]
    sampled = (
        candidates.filter(is_accepted)
        .selectExpr(*sample_exprs)
        .union(waitlist_accepted.selectExpr(*sample_exprs))
    )
    sample_lookup = make_lookup(
        sampled.groupBy(*sampled.columns).agg(*named_exprs(_wins="count(*)")),
        ["_digest"],
    )
    return (
        lookup_join(hashed, sample_lookup)
        .distinct()
        .selectExpr(
            "*", f"explode(sequence(0L, _wins - 1, {_SAMPLE_CHUNK_SIZE})) AS _done"
        )
        .selectExpr(
            "*",
            f"explode(sequence(1, least(_wins - _done, {_SAMPLE_CHUNK_SIZE}))) AS _win",
        )
        .selectExpr(*columns, "stratum_rows", "weight")
    )


def _assign_sample_keys(digest_counts: DataFrame, seed: int) -> DataFrame:
    """Return one row per copy not rejected outright, with a sample key ``_lot`` between 0 and the stratum size."""
    sample_key = expr(
        f"(xxhash64(_digest, _copy, {seed:d}) / pow(2, 64) + 0.5D) * stratum_rows"
    )
    is_candidate = "_lot < _quota + _margin"

    # A task expands at most `block_size` copies of a row. A row with more keeps its first copy as a marker, and
    # its remaining blocks are repartitioned across all tasks.
    block_size = rows_per_task(digest_counts.sparkSession)
    has_overflow = f"_copy = 1 AND _copies > {block_size}"
    first_block, metrics = materialize_with_metrics(
        digest_counts.selectExpr(
            "*", f"explode(sequence(1L, least(_copies, {block_size}))) AS _copy"
        )
        .withColumn("_lot", sample_key)
        .filter(f"{is_candidate} OR {has_overflow}"),
        long_rows=f"count_if({has_overflow})",
    )
    if not metrics["long_rows"]:
        return first_block
    remaining_blocks = materialize(
        first_block.filter(has_overflow)
        .withColumn(
            "_copy",
            expr(f"explode(sequence({block_size + 1}L, _copies, {block_size}L))"),
        )
        .repartition(digest_counts.sparkSession.sparkContext.defaultParallelism)
        .withColumn(
            "_copy",
            expr(f"explode(sequence(_copy, least(_copies, _copy + {block_size - 1})))"),
        )
        .withColumn("_lot", sample_key)
        .filter(is_candidate)
    )
    return first_block.filter(is_candidate).unionByName(remaining_blocks)
