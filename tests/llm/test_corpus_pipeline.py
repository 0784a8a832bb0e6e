import pytest

import corpus_pipeline
from claimloom.llm import plans
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    edge_case_rows,
    make_documents,
    replace_words,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_packing import expected_pieces
from tests.llm.test_quality import make_junk_text

PASSAGE = f"<{prose(900, 60)}>"
QUESTION = prose(901, 15)
CLEAN_DOCS = [(key, prose(key, 100)) for key in range(1000, 1040)]
INJECTED_DOCS = [
    *[(key, make_junk_text(key, 80)) for key in range(2000, 2030)],
    (3000, CLEAN_DOCS[0][1]),
    (3001, replace_words(CLEAN_DOCS[1][1], 0, 1)),
    (4000, f"{prose(4000, 100)} a{PASSAGE}"),
    (4001, f"{PASSAGE}b {prose(4001, 100)}"),
    (4002, PASSAGE),
    (5000, f"{prose(5000, 100)} {QUESTION}"),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    docs_df = make_documents(spark, CLEAN_DOCS + INJECTED_DOCS).selectExpr(
        "*", "'en' lang", "'web' source", "bigint(len(text)) n_chars"
    )
    docs_df.write.parquet(f"{directory}/documents.parquet")
    labels_df = docs_df.filter("doc_id < 3000").selectExpr(
        "doc_id", "int(doc_id < 2000) AS quality"
    )
    labels_df.write.parquet(f"{directory}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


def test_removes_injected_defects_and_packs_clean_documents_intact(spark, corpus_dir):
    expected_docs = [
        *CLEAN_DOCS,
        (4000, f"{prose(4000, 100)} a"),
        (4001, f"b {prose(4001, 100)}"),
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, corpus_dir).drop("sequence_id", "offset"),
        expected_pieces(expected_docs, 2048),
    )


def test_recomputes_n_chars_after_removing_repeated_passages(spark, corpus_dir):
    docs_df = plans.read(spark, corpus_dir, "documents")
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, corpus_dir)
    assert (
        deduplicated_df.dtypes == docs_df.dtypes
        and deduplicated_df.filter("n_chars <> length(text)").isEmpty()
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, corpus_dir, name, stage
):
    output_cols = [
        "score",
        "predicted",
        "component_id",
        "kept_text",
        "n_removed",
        "contaminated",
        "length",
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, edge_case_rows()[:18]), *output_cols
    )
    result_df = stage(spark, docs_df, corpus_dir)
    rows = result_df.collect()
    assert {1, 2, 3, 8, -14, None} <= {row.doc_id for row in rows}
    if name != "sequence_packing":
        assert result_df.dtypes == docs_df.dtypes and {
            value for row in rows for value in row[2:]
        } == {"mine"}
    assert stage(spark, make_documents(spark, []), corpus_dir).collect() == []
