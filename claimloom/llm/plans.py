"""Entry points that take ``(spark, data_dir)`` and run each operator with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, trim

from claimloom.llm.decontamination import mark_contamination
from claimloom.llm.html_extraction import extract_main_text
from claimloom.llm.jaccard_join import group_similar
from claimloom.llm.lm_scoring import score_texts
from claimloom.llm.neighbours import find_nearest_neighbours
from claimloom.llm.packing import tokenize_and_chunk, pack_pieces
from claimloom.llm.quality import (
    QualityModel,
    fit_quality_model,
    sample_labelled_texts,
    score_quality,
)
from claimloom.llm.substring_dedup import remove_repeated_windows
from claimloom.llm.suffix_dedup import remove_repeated_bytes
from claimloom.sources.tables import table_path

NUM_FOLDS = 5


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def in_fold(fold: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to this fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents, holding out fold 0."""
    return fit_quality_model(
        sample_labelled_texts(
            _read_documents(spark, data_dir),
            read(spark, data_dir, "labels").filter(~in_fold(0)),
        )
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    scored_df = score_quality(
        _read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", in_fold(0).alias("held_out"), "score", "predicted"
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on four of the five folds."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", in_fold(1))
    return score_texts(docs, train=~col("held_out")).drop("text")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    return group_similar(_read_documents(spark, data_dir)).drop("text")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with ten-word benchmark windows and summarize the matching items."""
    return mark_contamination(
        _read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and summarize the result for each document."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) n_spans",
        "sha2(kept_bytes, 256) kept_sha256",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, queries=embeddings.filter("vec_id % 20 = 0")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word windows that occur more than once and summarize the result for each document."""
    normalized_text = trim(regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_windows(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    return pack_pieces(
        tokenize_and_chunk(_read_documents(spark, data_dir))
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    return extract_main_text(
        read(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")
