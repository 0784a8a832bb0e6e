import random
from collections import defaultdict
from itertools import combinations

import pytest

from claimloom.llm import jaccard_join, plans
from claimloom.llm.jaccard_join import (
    choose_boundary,
    group_similar,
    find_similar_pairs,
)
from claimloom.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.compare import assert_same_rows
from tests.llm.brute_force import make_shingles, cluster_by_similarity
from tests.llm.corpora import (
    assert_matches_statement,
    assert_preserves_extra_columns,
    edge_case_rows,
    make_documents,
    replace_words,
    prose,
)


def assert_matches_all_pairs(result_df, rows, threshold_pct=75, shingle_size=5):
    shingle_sets = [make_shingles(text, shingle_size) for _, text in rows]
    labels = cluster_by_similarity(shingle_sets, threshold_pct)
    members = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels):
        members[label].append(doc_id)
    min_ids = {
        label: min(set(ids) - {None}, default=None) for label, ids in members.items()
    }

    actual = result_df.select(
        "doc_id", "n_shingles", "component_id", "component_size", "is_representative"
    ).collect()
    expected = [
        (row[0], len(shingles), min_ids[label], len(members[label]))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]
    assert_same_rows([row[:-1] for row in actual], expected)
    assert_same_rows(
        [row[:1] for row in actual if row.is_representative],
        [(min_id,) for min_id in min_ids.values()],
    )


def make_borderline_duplicates():
    """Generate near-duplicates of varied lengths without their originals, so many pairs lie around the threshold."""
    rng = random.Random(0)
    texts = [
        replace_words(
            prose(num_words, num_words),
            rng.randrange(10**6),
            rng.randint(0 if num_words < 60 else 1, 1 + num_words // 45),
        )
        for num_words in (12, 25, 40, 70, 140, 300)
        for _ in range(25)
    ]
    source_words = prose(7, 400).split()
    return list(
        enumerate(
            texts
            + [
                " ".join(source_words[start : start + 60]) for start in range(0, 340, 8)
            ],
            1000,
        )
    )


@pytest.mark.parametrize("boundary", [1, 60, 400])
def test_components_match_all_pairs_for_any_boundary(spark, monkeypatch, boundary):
    monkeypatch.setattr(jaccard_join, "choose_boundary", lambda sets_df: boundary)
    rows = edge_case_rows() + make_borderline_duplicates()
    assert_matches_all_pairs(group_similar(make_documents(spark, rows)), rows)


@pytest.mark.parametrize("boundary", [1, 60, 400])
def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch, boundary):
    monkeypatch.setattr(jaccard_join, "choose_boundary", lambda sets_df: boundary)
    rows = make_borderline_duplicates()
    ids_by_shingles = defaultdict(list)
    for doc_id, text in rows:
        ids_by_shingles[make_shingles(text)].append(doc_id)
    pairs = [
        (ids_by_shingles[a][0], ids_by_shingles[b][0], len(a & b) / len(a | b))
        for a, b in combinations(ids_by_shingles, 2)
    ]
    matches = find_similar_pairs(make_documents(spark, rows))
    assert_same_rows(matches.pairs, [pair for pair in pairs if pair[2] >= 0.75])
    assert_same_rows(
        matches.copies,
        [
            (member_id, ids[0])
            for ids in ids_by_shingles.values()
            if ids[1:]
            for member_id in ids
        ],
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = jaccard_join._verified
    verified_dfs = []
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda *args: verified_dfs.append(original_verify(*args)) or verified_dfs[-1],
    )
    rows = [(doc_id, replace_words(prose(0, 200), doc_id, 1)) for doc_id in range(2000)]
    assert_same_rows(
        group_similar(make_documents(spark, rows)).select("component_id").distinct(),
        [(0,)],
    )
    assert sum(df.count() for df in verified_dfs) < 10 * len(rows)


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(
    spark, nothing_is_small
):
    words = [f"w{number}" for number in range(12)]
    texts = [
        words[:10],
        words[:12],
        ["x", *words[3:]],
        ["a", "b"],
        ["A", "B"],
        ["a", "b", "c"],
        [],
        [],
    ]
    rows = list(enumerate(map(" ".join, texts)))
    groups_df = group_similar(make_documents(spark, rows)).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_same_rows(
        groups_df,
        [
            (0, 6, 0),
            (1, 8, 0),
            (2, 6, 2),
            (3, 1, 3),
            (4, 1, 3),
            (5, 1, 5),
            (6, 0, 6),
            (7, 0, 7),
        ],
    )


def test_low_threshold_with_single_word_shingles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "choose_boundary", lambda sets_df: 4)
    monkeypatch.setattr(jaccard_join, "_PAIRS_PER_ENTRY", 0)
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(f"w{rng.randrange(150)}" for _ in range(rng.randint(1, 6))))
        for doc_id in range(200)
    ]
    assert_matches_all_pairs(
        group_similar(make_documents(spark, rows), 0.5, shingle=1), rows, 50, 1
    )


def test_chooses_boundary_where_scans_become_cheaper_than_subsets(spark):
    def compute_boundary(*scan_costs):
        rows = [
            (size, size // 4, cost) for size, cost in zip((8, 40, 4000), scan_costs)
        ]
        return choose_boundary(
            spark.createDataFrame(rows, "size bigint, spare int, scan_cost bigint")
        )

    assert compute_boundary(3, 11, 1001) == compute_boundary() == 1
    assert compute_boundary(10**4, 10**4, 10**4) == 41
    assert compute_boundary(3, 11, 10**9) == 4001


def test_handles_empty_input_and_conflicting_columns(spark):
    assert group_similar(make_documents(spark, [])).collect() == []
    assert_preserves_extra_columns(
        group_similar, make_documents(spark, edge_case_rows()[:16]), "component_id"
    )


def test_plan_matches_all_pairs(spark, data_dir):
    rows = plans.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    groups_df = plans.jaccard_join(spark, data_dir)
    assert_matches_all_pairs(groups_df, rows)
    assert_matches_statement(groups_df, data_dir, NEAR_DUPLICATE_GROUPS_SQL)
