"""Test the operators for skewed data against single-machine reference implementations."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from math import ceil, sqrt
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, spark_partition_id

from claimloom.operators.clipping import sigma_clip
from claimloom.operators.components import connected_components
from claimloom.operators.lookup import lookup_join, make_lookup
from claimloom.operators.percentiles import exact_percentiles
from claimloom.operators.ranking import with_running_total
from claimloom.operators.salting import repartition_salted
from claimloom.operators.sampling import stratified_sample
from claimloom.reports import baskets
from claimloom.reports.prices import trimmed_cost_baseline
from claimloom.schema import DRUG, STATE, YEAR
from claimloom.session import BROADCAST_BYTES, ROWS_PER_TASK
from claimloom.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.rows import to_dataframe, make_staged_record


def table(spark, rows, *columns):
    return spark.createDataFrame(pa.table(list(zip(*rows)), list(columns)))


def make_grouped_df(spark, groups):
    return table(
        spark,
        [(key, float(value)) for key, values in groups.items() for value in values],
        "key",
        "x",
    )


def max_partition_fraction(df):
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_lookup_join_is_null_safe_and_preserves_duplicates(spark, any_size):
    facts = table(spark, [("hot",)] * 30 + [(None,)] * 9 + [("",), ("other",)], "key")
    lookup = make_lookup(
        table(
            spark, [("hot", 1), ("hot", 2), (None, 3), ("unused", 4)], "key", "value"
        ),
        ["key"],
    )
    matched = [("hot", 1), ("hot", 2)] * 30 + [(None, 3)] * 9

    assert_same_rows(lookup_join(facts, lookup), matched)
    assert_same_rows(
        lookup_join(facts, lookup, "left"), matched + [("", None), ("other", None)]
    )
    assert_same_rows(
        lookup_join(facts, lookup, "semi"), [("hot",)] * 30 + [(None,)] * 9
    )
    assert_same_rows(lookup_join(facts, lookup, "anti"), [("",), ("other",)])


def test_salting_spreads_duplicate_rows_across_partitions(spark, configure):
    configure(BROADCAST_BYTES, 0)
    configure(ROWS_PER_TASK, 100)
    configure("spark.sql.adaptive.enabled", False)
    facts = spark.range(12_800, numPartitions=64).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    lookup = make_lookup(spark.range(12_800).toDF("key"), ["key"])

    assert max_partition_fraction(facts.repartition("key")) > 0.5
    assert max_partition_fraction(lookup_join(facts, lookup)) < 0.2
    assert max_partition_fraction(repartition_salted(facts, ["key"])) < 0.2


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_hot_key_in_single_input_partition_is_spread_across_partitions(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    configure(ROWS_PER_TASK, 100)
    configure("spark.sql.adaptive.enabled", False)
    facts = spark.range(10_000, numPartitions=1).selectExpr("0L AS key", "id")
    lookup = make_lookup(spark.range(1000).toDF("key"), ["key"])

    assert max_partition_fraction(lookup_join(facts, lookup).filter("id >= 0")) < 0.25
    assert max_partition_fraction(repartition_salted(facts, ["key"])) < 0.25


def test_running_totals_continue_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = Random(0)
    rows = [(row_id, rng.choice([5, 5, rng.randrange(100)])) for row_id in range(500)]
    ranked_df = with_running_total(
        table(spark, rows, "id", "amount"), [desc("amount"), asc("id")], "amount"
    )

    rows.sort(key=lambda row: -row[1])
    totals = list(accumulate(amount for _, amount in rows))
    assert_same_rows(
        ranked_df, [(*row, i + 1, totals[i], totals[-1]) for i, row in enumerate(rows)]
    )


def test_percentiles_are_exact(spark, any_size):
    rng = Random(0)
    groups = {
        None: [3],
        "pair": [-1, 1e12],
        "spread": [rng.lognormvariate(0, 5) * rng.choice([-1, 1]) for _ in range(301)],
        "copies": [7] * 200 + [6.999, 7.001, 0],
        "crowded": [50 + step * 1e-11 for step in range(300)] + [50.5],
    }
    quantiles = {"lowest": 0, "p33": 0.33, "median": 0.5, "p95": 0.95, "highest": 1}
    result = exact_percentiles(make_grouped_df(spark, groups), ["key"], "x", quantiles)
    expected = [
        (key, len(x), *np.quantile(x, list(quantiles.values())).tolist())
        for key, x in groups.items()
    ]
    assert collect_rows(result.filter("key = 'crowded'").select("median")) == [
        (groups["crowded"][150],)
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("rows_per_task", [60, 100_000])
def test_sigma_clip_iterates_until_convergence(spark, configure, rows_per_task):
    configure(ROWS_PER_TASK, rows_per_task)
    rng = Random(0)
    groups = {
        None: [0.1] * 150,
        "one at a time": [1, 2] * 40 + [10.0**power for power in range(1, 41)],
        "both sides": [rng.gauss(0, 1) * rng.paretovariate(3) for _ in range(600)],
    }

    def compute_clipped_stats(values):
        inliers = np.array(values)
        while (
            np.ptp(inliers)
            and (is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std()).any()
        ):
            inliers = inliers[~is_outlier]
        return (
            len(values),
            len(inliers),
            float(inliers.mean()),
            float(inliers.min()),
            float(inliers.max()),
        )

    result = sigma_clip(make_grouped_df(spark, groups), ["key"], "x")
    assert_same_rows(
        result,
        [(key, *compute_clipped_stats(values)) for key, values in groups.items()],
    )


def test_floating_point_error_does_not_trim_records(spark, any_size):
    equal_rate_records = [
        make_staged_record(brand="EQUAL", claims=1, cost=0.1)
    ] * 30 + [make_staged_record(brand="EQUAL", claims=3, cost=0.3)]
    costs = [(n / 10, 99) for n in range(1, 30)] + [
        (n * 1e7, n * 1e7 + 0.01) for n in range(1, 31)
    ]
    boundary_records = [
        make_staged_record(brand=str(base_cost), claims=7, cost=c)
        for base_cost, boundary_cost in costs
        for c in [base_cost] * 9 + [boundary_cost]
    ]
    baselines = trimmed_cost_baseline(
        to_dataframe(spark, equal_rate_records + boundary_records)
    )
    assert collect_rows(baselines.agg(F.count("*"), F.sum("dropped_records"))) == [
        (60, 0)
    ]


@pytest.mark.parametrize("rows_per_task", [40, 100_000])
def test_connected_components_on_chain_star_and_small_graphs(
    spark, configure, rows_per_task
):
    configure(ROWS_PER_TASK, rows_per_task)
    chain = [f"chain {i}" for i in Random(0).sample(range(200), 200)]
    spokes = [f"spoke {i}" for i in range(150)]
    edges = [
        *pairwise(chain),
        *(("hub", spoke) for spoke in spokes),
        ("x", "y"),
        ("y", "x"),
        ("loop", "loop"),
    ]

    nodes_by_component = defaultdict(list)
    for node, component in collect_rows(
        connected_components(table(spark, edges, "a", "b"))
    ):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        sorted(chain),
        sorted(["hub", *spokes]),
        ["x", "y"],
    ]


def test_itemset_counts_include_baskets_of_every_size(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PAIRS_PER_SHARE", 5)
    rng = Random(0)
    drugs = [f"DRUG {i:02d}" for i in range(30)]
    drug_baskets = [drugs] * 2 + [
        sorted(rng.sample(drugs[:9], rng.randint(1, 6))) for _ in range(40)
    ]
    records = to_dataframe(
        spark,
        [
            make_staged_record(npi=str(npi), drug=drug)
            for npi, basket in enumerate(drug_baskets)
            for drug in basket * 2
        ],
    )
    counts = Counter(
        itemset
        for basket in drug_baskets
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )

    pairs = baskets.co_prescribed_drugs(records).select(
        "drug_a", "drug_b", "baskets_both"
    )
    assert_same_rows(
        pairs,
        [(*itemset, count) for itemset, count in counts.items() if len(itemset) == 2],
    )
    frequent_itemsets = [
        ((*itemset, None)[:4], count)
        for itemset, count in counts.items()
        if len(itemset) > 2 and count >= 4
    ]
    assert_same_rows(
        baskets.frequent_drug_sets(records),
        [(*names, count, count / 42) for names, count in frequent_itemsets],
    )


def test_large_basket_is_spread_across_partitions(spark):
    basket_items = spark.range(3000).selectExpr(
        "'1' AS prscrbr_npi", "2021 AS data_year", "string(id) AS gnrc_name"
    )
    assert max_partition_fraction(baskets.Baskets.of(basket_items).shares()) < 0.2


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_stratified_sample_is_exact_representative_and_independent_of_partitioning(
    spark, request, configure, folder
):
    source_df = read_table(spark, request.getfixturevalue(folder), "source_records")
    population = collect_rows(source_df)
    sample = collect_rows(stratified_sample(source_df, [YEAR, STATE]))
    year_idx, state_idx, drug_idx = (
        source_df.columns.index(name) for name in (YEAR, STATE, DRUG)
    )

    stratum_sizes = Counter((row[year_idx], row[state_idx]) for row in population)
    assert Counter((row[year_idx], row[state_idx], *row[-2:]) for row in sample) == {
        (*stratum, size, size / ceil(size / 20)): ceil(size / 20)
        for stratum, size in stratum_sizes.items()
    }
    assert Counter(row[:-2] for row in sample) <= Counter(population)
    for name, count in Counter(row[drug_idx] for row in population).items():
        weighted_count = sum(row[-1] for row in sample if row[drug_idx] == name)
        assert abs(weighted_count - count) / len(population) <= 2 / sqrt(len(sample))

    configure(ROWS_PER_TASK, 7)
    assert_same_rows(stratified_sample(source_df.repartition(5), [YEAR, STATE]), sample)


def test_duplicate_rows_are_sampled_individually(spark, configure):
    configure(ROWS_PER_TASK, 1000)
    df = spark.range(60_000).selectExpr(
        "0 AS stratum", "if(id % 3 = 0, -1, id) AS value"
    )
    sample_size, duplicate_count = (
        stratified_sample(df, ["stratum"])
        .selectExpr("count(*)", "count_if(value = -1)")
        .first()
    )
    assert sample_size == 3000 and 900 < duplicate_count < 1100
