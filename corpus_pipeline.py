"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. Every stage except the last preserves its input columns, regardless of their names. Null text is treated as
empty, rows with null or duplicate ids are processed normally, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.decontamination import drop_contaminated
from claimloom.llm.jaccard_join import drop_similar
from claimloom.llm.packing import tokenize_and_chunk, pack_pieces
from claimloom.llm.plans import train_quality_model, read
from claimloom.llm.quality import score_quality
from claimloom.llm.suffix_dedup import remove_repeated_bytes
from claimloom.workspace import new_scratch_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = train_quality_model(spark, sf_dir)
    return _apply_preserving_columns(
        docs, lambda df: score_quality(df, model).filter("predicted = 1")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group and all texts without words."""
    return _apply_preserving_columns(docs, drop_similar)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all 200-byte passages that occur more than once, and recompute ``n_chars`` for modified texts.

    A document is dropped only if the removal leaves it empty or whitespace-only.
    """

    def remove_passages(df: DataFrame) -> DataFrame:
        updates = {"text": "kept_text"} | (
            {"n_chars": "length(kept_text)"} if "n_chars" in df.columns else {}
        )
        return (
            remove_repeated_bytes(df)
            .filter(r"n_removed = 0 OR kept_text RLIKE r'\S'")
            .withColumns(
                {
                    name: F.expr(f"if(n_removed = 0, {name}, {expr})")
                    for name, expr in updates.items()
                }
            )
        )

    return _apply_preserving_columns(docs, remove_passages)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return _apply_preserving_columns(
        docs, lambda df: drop_contaminated(df, read(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    return pack_pieces(tokenize_and_chunk(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is written to the shared directory and read back."""
    docs = read(spark, sf_dir, "documents")
    scratch_dir = new_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with passthrough columns temporarily renamed, so its output cannot overwrite them."""
    aliases = [
        name if name in ("doc_id", "text", "n_chars") else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
