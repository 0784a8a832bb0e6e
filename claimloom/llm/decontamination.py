"""Finding and removing the passages of benchmark items in training documents, with built-in functions only."""

from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    translate,
    unhex,
    when,
)

from claimloom.functions.aggregates import named_exprs
from claimloom.llm.frames import PassthroughColumns, settle
from claimloom.operators.lookup import Lookup, make_lookup, sparse_left_join
from claimloom.session import get_broadcast_threshold

# The characters between words: all of ASCII but letters and digits. They are listed singly, since Java then looks them
# up in a table, which is several times faster than trying one range after the other.
_SEPARATOR_CHARS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATOR_CHARS}]+"
_MIN_BROADCAST_SIZE = 2**16


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text"
) -> DataFrame:
    """Find the words of each document that lie in a window of a ``benchmark`` item ``(item_id, text)``.

    Words are runs of ASCII letters, digits and other scripts' characters, with A to Z in lower case. A window is
    ``window`` consecutive words of an item, or the whole of a shorter item. Null and empty texts have no words, on
    either side. Equal documents get equal results, repeated items count once, and an item without an id marks words
    but is not listed.

    Adds ``n_words``, ``n_hit``, ``item_ids`` (as sorted strings), ``hit_spans`` (maximal half-open intervals of word
    positions), ``contaminated`` and ``kept_text``: the text without the hit words and what separates them from the
    word before. Removing words can bring new ones together; those are not searched again.

    The findings are broadcast back to the texts. If they are too many, only texts that may have one are shuffled.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    passengers = PassthroughColumns(docs)
    column = passengers.alias_of(text)
    keyed = passengers.rows.withColumn("digest", unhex(sha2(column, 256)))
    hits = _find_ngram_matches(
        keyed.select("digest", _tokenize(column).alias("words")),
        _build_benchmark_lookup(benchmark, window),
    )

    # Words are counted before the join, so that it carries no text for a caller who wants only the figures.
    counted = keyed.withColumn(
        "n_words",
        coalesce(regexp_count(column, lit(_WORD_PATTERN)), lit(0)).cast("bigint"),
    )
    found = sparse_left_join(counted, make_lookup(_aggregate_matches(hits), ["digest"]))
    results = {
        "n_hit": expr("coalesce(n_hit, 0L)"),
        "item_ids": expr("coalesce(item_ids, array())"),
        "hit_spans": expr("coalesce(hit_spans, array())"),
        "contaminated": expr("n_hit IS NOT NULL"),
        "kept_text": when(expr("n_hit IS NULL"), col(column)).otherwise(
            _remove_spans(column, "hit_spans")
        ),
    }
    return passengers.restore(found.withColumns(results), ["n_words", *results])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """The documents in which :func:`mark_contamination` finds nothing, with the columns that it adds."""
    return mark_contamination(docs, benchmark, window).filter("NOT contaminated")


def _tokenize(column: str) -> Column:
    lowered = translate(coalesce(column, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)


def _explode_ngrams(rows: DataFrame) -> DataFrame:
    """One row for each ``start``, from 0, of ``width`` of the ``words``, with the ``gram`` there and its ``hash``."""
    return (
        rows.filter("width BETWEEN 1 AND size(words)")
        .selectExpr("*", "explode(sequence(0, size(words) - width)) AS start")
        .selectExpr(
            "*",
            "xxhash64(slice(words, start + 1, width)) AS hash",
            "slice(words, start + 1, width) AS gram",
        )
    )


def _build_benchmark_lookup(benchmark: DataFrame, window: int) -> Lookup:
    items = benchmark.select(
        col("item_id").cast("string"), _tokenize("text").alias("words")
    )
    windows = _explode_ngrams(
        items.withColumn("width", least(size("words"), lit(window)))
    )
    distinct = windows.selectExpr("hash", "gram AS item_gram", "item_id").distinct()
    return make_lookup(
        distinct, ["hash"], widths="array_join(collect_set(size(item_gram)), ', ')"
    )


def _find_ngram_matches(texts: DataFrame, windows: Lookup) -> DataFrame:
    """Every occurrence of an item's window in the texts, found by hash and verified word by word.

    The texts never move. Windows too many for one broadcast are split into parts, with one scan for each.
    """
    probes = _explode_ngrams(
        texts.withColumn(
            "width", expr(f"explode(array({windows.metrics['widths'] or 0}))")
        )
    )
    parts = max(
        1,
        ceil(
            windows.size_bytes
            / max(get_broadcast_threshold(texts.sparkSession), _MIN_BROADCAST_SIZE)
        ),
    )

    def scan(part: int) -> DataFrame:
        table = windows.rows.filter(f"pmod(xxhash64(hash, item_id), {parts}) = {part}")
        # Written as an equality, the check would become part of the key, and every probe would copy its words.
        verified = probes.join(broadcast(table), "hash").filter(
            "array_contains(array(item_gram), gram)"
        )
        return settle(verified.select("digest", "start", "width", "item_id"))

    return reduce(DataFrame.union, map(scan, range(parts)))


def _aggregate_matches(hits: DataFrame) -> DataFrame:
    """Each hit text's figures. Its sets are no larger than its own words and the benchmark's ids."""
    firsts = "filter(places, (place, i) -> NOT get(places, i - 1) <=> place - 1)"
    lasts = "filter(places, (place, i) -> NOT get(places, i + 1) <=> place + 1)"
    return (
        hits.selectExpr(
            "digest",
            "item_id",
            "explode(sequence(bigint(start), start + width - 1)) AS place",
        )
        .groupBy("digest")
        .agg(
            *named_exprs(
                places="sort_array(collect_set(place))",
                item_ids="sort_array(collect_set(item_id))",
            )
        )
        .selectExpr(
            "digest",
            "bigint(size(places)) AS n_hit",
            "item_ids",
            f"zip_with({firsts}, {lasts}, (head, tail) -> named_struct('start', head, 'end', tail + 1)) AS hit_spans",
        )
    )


def _remove_spans(column: str, spans: str) -> Column:
    """The text without the words in the intervals. A piece is a word with what precedes it, or the text's tail."""
    pieces = f"regexp_extract_all({column}, r'[{_SEPARATOR_CHARS}]*+[^{_SEPARATOR_CHARS}]*+', 0)"
    starts = f"array_prepend({spans}.end, 0L)"
    ends = f"array_append({spans}.start, bigint(size(pieces)))"
    gaps = f"zip_with({starts}, {ends}, (head, tail) -> slice(pieces, int(head) + 1, int(tail - head)))"
    return expr(
        f"transform(array({pieces}), pieces -> array_join(flatten({gaps}), ''))[0]"
    )
