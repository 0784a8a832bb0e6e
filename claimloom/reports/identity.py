"""Entity resolution for prescriber NPIs that likely belong to the same person or organisation."""

from pyspark.sql import DataFrame

from claimloom.functions.aggregates import named_exprs
from claimloom.operators.components import connected_components
from claimloom.operators.filters import filter_non_empty
from claimloom.operators.lookup import lookup_join, make_lookup
from claimloom.schema import CITY, FIRST_NAME, LAST_NAME, NPI, STATE
from claimloom.workspace import materialize

IDENTITY_COLUMNS = (LAST_NAME, FIRST_NAME, CITY, STATE)


def identity_groups(records: DataFrame) -> DataFrame:
    """Return each NPI with the minimum NPI and size of its identity group.

    NPIs match if they appear with the same full name, city and state, and each group is a connected component of
    these matches. Each NPI is linked only to the minimum NPI for its match key, so a common name produces a star
    graph rather than an edge for every pair.
    """
    identities = materialize(
        filter_non_empty(records, NPI).select(NPI, *IDENTITY_COLUMNS).distinct()
    )
    shared_keys = (
        filter_non_empty(identities, *IDENTITY_COLUMNS)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(*named_exprs(first_npi=f"min({NPI})", ids="count(*)"))
        .filter("ids > 1")
    )
    edges = lookup_join(
        identities, make_lookup(shared_keys, IDENTITY_COLUMNS)
    ).selectExpr(f"{NPI} AS a", "first_npi AS b")

    components = make_lookup(
        connected_components(edges).withColumnRenamed("node", NPI), [NPI]
    )
    groups = components.rows.groupBy("component").agg(
        *named_exprs(group_npi=f"min({NPI})", group_size="count(*)")
    )
    matched = lookup_join(components.rows, make_lookup(groups, ["component"])).drop(
        "component"
    )
    unmatched = lookup_join(identities.select(NPI).distinct(), components, "anti")
    return matched.union(
        unmatched.selectExpr(NPI, f"{NPI} AS group_npi", "1L AS group_size")
    )
