"""Market basket analysis of co-prescribed drugs. A *basket* is the set of drugs for one prescriber and year.

Drug names are deduplicated within a basket, so its size is bounded by the number of drugs, not the number of records.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from claimloom.functions.aggregates import named_exprs
from claimloom.operators.filters import filter_non_empty
from claimloom.operators.lookup import lookup_join, make_lookup
from claimloom.schema import DRUG, NPI, YEAR
from claimloom.session import get_shuffle_partitions
from claimloom.workspace import materialize, materialize_with_metrics

PAIRS_PER_SHARE = 20_000
PAIRS_PER_TASK = 20_000_000


@dataclass(frozen=True)
class Baskets:
    """Deduplicated baskets and their size metrics.

    ``rows`` holds each distinct basket as a sorted ``drugs`` array with its frequency in ``copies``. ``count`` is the
    number of baskets before deduplication, and ``pairs`` estimates the number of drug pairs to process.
    """

    rows: DataFrame
    count: int
    pairs: float

    @classmethod
    def of(cls, members: DataFrame) -> "Baskets":
        """Build baskets from (prescriber, year, drug) rows."""
        baskets = members.groupBy(NPI, YEAR).agg(
            *named_exprs(drugs=f"sort_array(collect_set({DRUG}))")
        )
        distinct_baskets, metrics = materialize_with_metrics(
            baskets.groupBy("drugs").agg(
                *named_exprs(copies="count(*)", pairs="pow(size(drugs), 2) / 2")
            ),
            baskets="coalesce(sum(copies), 0)",
            pairs="coalesce(sum(pairs), 0)",
        )
        return cls(distinct_baskets, metrics["baskets"], metrics["pairs"])

    def shares(self) -> DataFrame:
        """Repartition the baskets to balance tasks by pair count rather than size in bytes.

        Large baskets are salted into ``shares`` rows to reduce skew. Each row generates the itemsets whose first drug
        is at position ``share``, ``share + shares``, and so on.
        """
        num_partitions = max(
            get_shuffle_partitions(self.rows.sparkSession),
            ceil(self.pairs / PAIRS_PER_TASK),
        )
        return (
            self.rows.selectExpr(
                "drugs",
                "copies",
                f"int(least(size(drugs), ceil(pairs / {PAIRS_PER_SHARE}))) shares",
            )
            .selectExpr("*", "explode(sequence(1, shares)) AS share")
            .repartition(num_partitions, "drugs", "share")
        )


def co_prescribed_drugs(records: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of drugs that appear in the same basket."""
    baskets = Baskets.of(filter_non_empty(records, NPI, DRUG))
    basket_items = baskets.rows.selectExpr("explode(drugs) AS drug", "copies")
    drug_counts = make_lookup(_count_itemsets(basket_items, ["drug"]), ["drug"])
    pairs = _count_itemsets(
        _extend_itemsets(_singleton_itemsets(baskets.shares()), "drug_2"),
        ["drug_1", "drug_2"],
    )
    pairs = pairs.toDF("drug_a", "drug_b", "baskets_both")
    for suffix in "ab":
        pairs = lookup_join(
            pairs,
            drug_counts.renamed(
                {"drug": f"drug_{suffix}", "baskets": f"baskets_{suffix}"}
            ),
        )
    return pairs.selectExpr(
        "*",
        f"baskets_both * {baskets.count}D / (double(baskets_a) * baskets_b) AS lift",
    )


def frequent_drug_sets(
    records: DataFrame,
    sizes: range = range(3, 5),
    min_support: float = 0.005,
    min_baskets: int = 4,
) -> DataFrame:
    """Find drug itemsets of the given ``sizes`` that meet ``min_support`` and ``min_baskets``, with exact counts.

    Infrequent drugs are pruned and identical baskets are merged. Frequent itemsets are then extended one drug at a
    time (Apriori), so the work for a large basket scales with its frequent itemsets rather than all of its subsets.
    FP-growth has no maximum itemset size and would enumerate every subset of the drugs common to a few large baskets.
    """
    basket_items = materialize(
        filter_non_empty(records, NPI, DRUG).select(NPI, YEAR, DRUG).distinct()
    )
    num_baskets = basket_items.drop(DRUG).distinct().count()
    is_frequent = (
        f"baskets >= {max(min_baskets, ceil(Fraction(str(min_support)) * num_baskets))}"
    )
    frequent_drugs = make_lookup(
        basket_items.groupBy(DRUG)
        .agg(*named_exprs(baskets="count(*)"))
        .filter(is_frequent),
        [DRUG],
    )
    salted_baskets = Baskets.of(
        lookup_join(basket_items, frequent_drugs, "semi")
    ).shares()
    itemsets = _singleton_itemsets(
        materialize(salted_baskets.filter(f"size(drugs) >= {min(sizes)}"))
    )

    columns = [f"drug_{position}" for position in range(1, max(sizes) + 1)]
    frequent = [frequent_drugs.renamed({DRUG: "drug_1"})]
    for size in range(2, len(columns) + 1):
        itemsets = _extend_itemsets(
            lookup_join(itemsets, frequent[-1], "semi") if size > 2 else itemsets,
            columns[size - 1],
        )
        suffix_lookup = frequent[-1].renamed(dict(zip(columns, columns[1:])))
        candidates = (
            lookup_join(
                itemsets.select(*columns[:size], "copies"), suffix_lookup, "semi"
            )
            if size > 2
            else itemsets
        )
        frequent.append(
            make_lookup(
                _count_itemsets(candidates, columns[:size]).filter(is_frequent),
                columns[:size],
            )
        )

    result = frequent[-1].rows
    for size in sizes[:-1]:
        result = result.unionByName(frequent[size - 1].rows, allowMissingColumns=True)
    return result.selectExpr("*", f"try_divide(baskets, {num_baskets}) AS support")


def _singleton_itemsets(salted_baskets: DataFrame) -> DataFrame:
    """Explode baskets into one row per drug, as ``drug_1``.

    ``taken`` is the 1-based position of the itemset's last drug within the basket.
    """
    start_positions = salted_baskets.selectExpr(
        "drugs", "copies", "explode(sequence(share, size(drugs), shares)) AS taken"
    )
    return start_positions.selectExpr("*", "drugs[taken - 1] AS drug_1")


def _extend_itemsets(itemsets: DataFrame, output_col: str) -> DataFrame:
    """Explode each itemset into one row per subsequent drug in its basket, storing that drug in ``output_col``."""
    return (
        itemsets.selectExpr(
            "*",
            "explode(sequence(least(taken + 1, size(drugs)), size(drugs))) AS place",
        )
        .filter("place > taken")
        .withColumns({"taken": col("place"), output_col: expr("drugs[place - 1]")})
        .drop("place")
    )


def _count_itemsets(itemsets: DataFrame, columns: list[str]) -> DataFrame:
    return itemsets.groupBy(*columns).agg(*named_exprs(baskets="sum(copies)"))
