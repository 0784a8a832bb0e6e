"""Main-text extraction from web pages using per-host wrapper induction."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    expr,
    lit,
    lower,
    octet_length,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from claimloom.llm.frames import PassthroughColumns, rebatch_by_size
from claimloom.llm.wrappers import extract_articles
from claimloom.operators.lookup import lookup_join, make_lookup
from claimloom.session import get_shuffle_partitions

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_COHORT_BYTES = 16 * 2**20


def extract_main_text(
    pages: DataFrame,
    cohort: int = 64,
    url: str = "url",
    html: str = "html",
    key: str = "page_id",
) -> DataFrame:
    """Replace each page's ``html`` with ``text`` (the article, one block per line) and ``n_chars``.

    Each host's pages are hash-partitioned into cohorts of about ``cohort`` pages, and a wrapper is induced per cohort.
    This uses every page while preventing skew from large hosts. Markup rules cover what page comparison cannot:
    scripts, forms, and elements marked as menus, adverts or comments are removed even if they vary between pages or
    the host has only one page.

    Character references are decoded and whitespace within a block is collapsed; ``<br>`` ends a block. Null or empty
    pages, and pages without an article, produce empty text. Pages with a null URL are treated as one host. Duplicate
    rows are preserved, and duplicated articles are not mistaken for boilerplate.
    """
    passthrough = PassthroughColumns(pages)
    result_schema = StructType.fromDDL("text string, n_chars bigint")
    url_col = passthrough.alias_of(url)
    html_col = passthrough.consume(html)
    with_host = passthrough.rows.withColumn(
        "host", regexp_extract(lower(url_col), _HOST_PATTERN, 1)
    )
    large_hosts = (
        with_host.groupBy("host")
        .agg(ceil(count("*") / cohort).alias("cohorts"))
        .filter("cohorts > 1")
    )
    page_hash = xxhash64(passthrough.alias_of(key), url_col, html_col)
    html_bytes = coalesce(html_col, lit("")).cast("binary")
    with_size = with_host.withColumns(
        {"lot": page_hash, html_col: html_bytes, "size": octet_length(html_bytes)}
    )
    schema = passthrough.schema_with(result_schema)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            compressed = pa.array(
                [
                    codec.compress(page.as_buffer(), asbytes=True)
                    for page in batch[html_col]
                ],
                pa.binary(),
            )
            yield batch.set_column(
                batch.schema.get_field_index(html_col), html_col, compressed
            )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in rebatch_by_size(batches, "size", _COHORT_BYTES):
            compressed = zip(batch[html_col].to_pylist(), batch["size"].to_pylist())
            articles = extract_articles(
                [codec.decompress(*page).to_pybytes().decode() for page in compressed]
            )
            texts = pa.array(articles, pa.string())
            passthrough_cols = batch.select(schema.names[: -len(result_schema)]).columns
            yield pa.record_batch(
                [*passthrough_cols, texts, pc.utf8_length(texts).cast(pa.int64())],
                schema.names,
            )

    cohorts = (
        lookup_join(
            with_size.mapInArrow(compress, with_size.schema),
            make_lookup(large_hosts, ["host"]),
            "left",
            with_host,
        )
        .withColumn("cohort", expr("pmod(lot, coalesce(cohorts, 1))"))
        .repartition(get_shuffle_partitions(pages.sparkSession), "host", "cohort")
        .groupBy("host", "cohort")
    )
    return passthrough.restore(
        cohorts.applyInArrow(extract, schema), result_schema.names
    )
