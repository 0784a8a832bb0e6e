"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

import random
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows

Row = tuple[int | None, str | None]

_SYLLABLES = ["ka", "lo", "Mi", "ne", "su", "ré", "ßa", "語", "to", "Vu", "É", "x,"]


def prose(seed: int, num_words: int) -> str:
    """Generate synthetic text that shares no long word sequence with text from another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[Row]:
    """Return nulls, blanks, duplicate rows, ids and texts, a shared passage, periodic text and one very long text."""
    passage, base_text = prose(1, 60), prose(2, 150)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one"),
        (5, "ONE"),
        (6, "no break\x00and\x1fcontrol"),
        (None, prose(3, 80)),
        (None, None),
        (7, prose(4, 70)),
        (7, prose(4, 70)),
        (8, prose(5, 50)),
        (8, prose(6, 50)),
        (9, "a" * 700),
        (10, "again " * 120),
        (11, f"{prose(7, 45)} between {prose(7, 45)}"),
        (12, base_text),
        (13, base_text.replace(" ", "\n ")),
        (-14, f"{prose(8, 20_000)} {passage} {prose(9, 50)}"),
        *[(20 + i, replace_words(base_text, i, i)) for i in range(8)],
        *[
            (100 + i, f"{prose(i + 100, i)} {passage} {prose(i + 300, 9)}")
            for i in range(90)
        ],
        *[(200 + i, prose(i + 500, 3 * i)) for i in range(30)],
    ]


def make_documents(spark: SparkSession, rows: Sequence[Row]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the given output columns and the operators' internal columns."""
    internal_cols = [
        "_0",
        "_1",
        "id",
        "size",
        "train",
        "recipient",
        "digest",
        "_salt",
        "dotted.name",
    ]
    return df.select(
        "*", *[lit("mine").alias(name) for name in [*internal_cols, *names]]
    )


def assert_preserves_extra_columns(
    operator, docs_df: DataFrame, output_col: str
) -> None:
    """Assert that extra columns pass through without affecting results, and one matching ``output_col`` is replaced."""
    baseline_df = operator(docs_df)
    extended_df = operator(with_conflicting_columns(docs_df, output_col.upper()))
    extra_cols = [
        name for name in extended_df.columns if name not in baseline_df.columns
    ]
    assert (
        extra_cols == with_conflicting_columns(docs_df).columns[len(docs_df.columns) :]
    )
    rows = [row.asDict() for row in extended_df.collect()]
    assert {row.pop(name) for row in rows for name in extra_cols} == {"mine"}
    assert sorted(map(repr, rows)) == sorted(
        repr(row.asDict()) for row in baseline_df.collect()
    )


def assert_matches_statement(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the columns and rows match a DuckDB query over the documents and benchmark in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
