"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each iteration,
every node merges into the neighbour with the lowest hash, itself included. Reseeding the hash each time shrinks any
graph, including long chains, by a constant factor on average, so the iteration count is logarithmic and each is cheaper
than the last. Only aggregations and lookup joins are used, so no task holds a hub's neighbours or an entire component.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tallydeck.operators.keyed import lookup_join
from tallydeck.storage.scratch import materialized


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component`` representative, ignoring self-loops."""
    mappings = []
    edges_df = _normalize_edges(edges_df)
    while not edges_df.isEmpty():
        mapping_df = materialized(
            _find_min_hash_neighbours(edges_df, seed=len(mappings)), "merges"
        )
        edges_df = _normalize_edges(
            map_to_component(
                map_to_component(edges_df, "a", mapping_df), "b", mapping_df
            )
        )
        mappings.append(mapping_df)
    if not mappings:
        return edges_df.toDF("node", "component")
    components_df = mappings.pop()
    for mapping_df in reversed(mappings):
        components_df = map_to_component(mapping_df, "component", components_df)
    return materialized(components_df, "components")


def map_to_component(
    df: DataFrame, node_col: str, components_df: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its component. A node missing from ``components_df`` maps to itself."""
    joined_df = lookup_join(df, components_df.toDF(node_col, "_component"), node_col)
    return joined_df.withColumn(node_col, coalesce("_component", node_col)).drop(
        "_component"
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return materialized(
        edges_df.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )


def _find_min_hash_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = (
        f"IF(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS lower_end"
    )
    return (
        edges_df.selectExpr("explode(array(a, b)) AS node", min_hash_endpoint)
        .groupBy("node")
        .agg(expr(f"min_by(lower_end, xxhash64({seed}, lower_end)) AS component"))
    )
