import re
from collections import defaultdict
from hashlib import sha256

from claimloom.llm import plans
from claimloom.llm.decontamination import mark_contamination
from claimloom.llm.statements import BENCHMARK_MATCHES_SQL
from tests.compare import assert_same_rows
from tests.llm.brute_force import (
    mask_to_spans,
    drop_masked,
    sliding_windows,
    split_words,
)
from tests.llm.corpora import (
    assert_matches_statement,
    assert_preserves_extra_columns,
    edge_case_rows,
    make_documents,
    prose,
)

BENCHMARK_ITEMS = [
    (9, prose(1, 60)),
    (10, prose(1, 25).upper()),
    (10, prose(1, 25).upper()),
    (100, prose(1, 12)),
    (11, "One!"),
    (12, "again, again; AGAIN"),
    (None, prose(4, 70)),
    (13, None),
    (14, " ... "),
    (15, prose(8, 900)),
]


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def normalize_words(text):
    return split_words(text, lower=True, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force(rows, items):
    """Yield each document's id, words, contamination mask and matching benchmark item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in (
            sliding_windows(words, min(10, len(words)))
            if (words := normalize_words(text))
            else ()
        ):
            item_ids_by_ngram[ngram].add(item_id)
    for doc_id, text in rows:
        words, matched_ids = normalize_words(text), set()
        mask = [False] * len(words)
        for width in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(words, width)):
                if ngram in item_ids_by_ngram:
                    mask[start : start + width] = [True] * width
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, words, mask, sorted(map(str, matched_ids - {None}))


def test_edge_case_rows_match_brute_force(spark, any_size):
    rows = edge_case_rows()
    expected = [
        (
            doc_id,
            len(words),
            sum(mask),
            item_ids,
            any(mask),
            mask_to_spans(mask),
            drop_masked(words, mask),
        )
        for doc_id, words, mask, item_ids in brute_force(rows, BENCHMARK_ITEMS)
    ]
    marked_df = mark_contamination(
        make_documents(spark, rows), make_benchmark(spark, BENCHMARK_ITEMS)
    )
    result_df = marked_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
        "contaminated",
        "hit_spans",
        "kept_text",
    )
    actual = [
        (*row, [*map(tuple, spans)], [*normalize_words(kept_text)])
        for *row, spans, kept_text in result_df.collect()
    ]
    assert_same_rows(actual, expected)


def test_preserves_text_around_removed_passages(spark):
    docs_df = make_documents(
        spark,
        [
            (1, "Keep  this: RED-fox, and\nthat (red fox)."),
            (2, "red fox"),
            (3, "Red É"),
            (4, None),
        ],
    )
    marked_df = mark_contamination(
        docs_df, make_benchmark(spark, [(1, "red fox"), (2, "red é")])
    ).select("doc_id", "kept_text")
    assert_same_rows(
        marked_df, [(1, "Keep  this, and\nthat)."), (2, ""), (3, "Red É"), (4, None)]
    )


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    rows = [(code, f"red{chr(code)}fox") for code in [*range(256), 0x2003, 0x1F600]]
    marked_df = mark_contamination(
        make_documents(spark, rows), make_benchmark(spark, [(1, "red fox")])
    )
    expected = [
        (code, len(words), sum(mask))
        for code, words, mask, _ in brute_force(rows, [(1, "red fox")])
    ]
    assert_same_rows(marked_df.select("doc_id", "n_words", "n_hit"), expected)


def test_handles_empty_input_and_conflicting_columns(spark):
    docs_df = make_documents(spark, edge_case_rows()[:16])
    benchmark_df = make_benchmark(spark, BENCHMARK_ITEMS)
    assert mark_contamination(make_documents(spark, []), benchmark_df).collect() == []
    assert (
        mark_contamination(docs_df, make_benchmark(spark, []))
        .filter("NOT contaminated AND kept_text <=> text")
        .count()
        == 16
    )
    assert_preserves_extra_columns(
        lambda df: mark_contamination(df, benchmark_df), docs_df, "n_hit"
    )


def test_plan_matches_brute_force(spark, data_dir):
    rows = plans.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            len(words),
            sum(mask),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            any(mask),
        )
        for doc_id, words, mask, item_ids in brute_force(
            rows, plans.read(spark, data_dir, "benchmark").collect()
        )
    ]
    assert any(row[-1] for row in expected)
    marked_df = plans.decontamination(spark, data_dir)
    assert_same_rows(marked_df, expected)
    assert_matches_statement(marked_df, data_dir, BENCHMARK_MATCHES_SQL)


def test_plan_does_not_shuffle_text_when_broadcast_is_disabled(
    spark, data_root, nothing_is_small, capsys
):
    plans.decontamination(spark, str(data_root / "sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    assert any("n_words#" in columns for columns in exchange_inputs)
    assert not any(re.search(r"\b(text|_1)#", columns) for columns in exchange_inputs)
    assert "Python" not in plan and "Arrow" not in plan
