"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from claimloom.operators.lookup import Lookup, lookup_join, make_lookup
from claimloom.workspace import coalesce_by_row_count, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its ``component``, identified by a representative node.

    The graph is contracted until no edges remain (Bögeholz, Brand and Todor, 2020): each node merges into the
    lowest-ranked of itself and its neighbours. The first iteration ranks by node ID, which immediately collapses any
    star centred on its smallest node. Later iterations rank by a reseeded hash, and each removes a constant fraction
    of the nodes regardless of path length or node degree. Nodes with only self-loops are excluded.
    """
    merge_mappings: list[Lookup] = []
    edges, metrics = materialize_with_metrics(_canonicalize_edges(edges))
    while edge_count := metrics["row_count"]:
        edges = coalesce_by_row_count(edges, edge_count)
        merge_mappings.append(
            make_lookup(
                coalesce_by_row_count(
                    _merge_targets(edges, seed=len(merge_mappings)), 2 * edge_count
                ),
                ["node"],
            )
        )
        contracted_edges = _canonicalize_edges(
            relabel(relabel(edges, "a", merge_mappings[-1]), "b", merge_mappings[-1])
        )
        edges, metrics = materialize_with_metrics(
            coalesce_by_row_count(contracted_edges, edge_count)
        )

    if not merge_mappings:
        return edges.toDF("node", "component")
    labels = merge_mappings.pop()
    for mapping in reversed(merge_mappings):
        labels = make_lookup(relabel(mapping.rows, "component", labels), ["node"])
    return labels.rows


def relabel(df: DataFrame, column: str, labels: Lookup) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` from ``labels``, leaving unmatched nodes unchanged."""
    label_lookup = labels.renamed({"node": column, "component": "_label"})
    return (
        lookup_join(df, label_lookup, "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranked_a, ranked_b = (
        f"struct({f'xxhash64({endpoint}, {seed})' if seed else 0} AS rank, {endpoint} AS id)"
        for endpoint in "ab"
    )
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"least({ranked_a}, {ranked_b}) AS first"
        )
        .groupBy("node")
        .agg(expr("min(first).id AS component"))
    )
