"""Connected components over graphs of names within a league or league-season."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.skew import HotKeySalter, split_by_group_size
from touchline.runtime import materialize


def connected_components(
    df: DataFrame, keys: Sequence[str], endpoints: tuple[str, str]
) -> DataFrame:
    """Return one row per group and vertex `name` in the edge list `df`, with its `component`.

    A component is identified by its smallest name. Groups that fit in one task use a single
    union-find pass; larger groups use iterative joins.
    """
    small_df, large_df = split_by_group_size(df.select(*keys, *endpoints), keys)
    schema = f"{df.select(*keys).schema.toDDL()}, name string, component string"

    def find_components(group: pa.Table) -> pa.Table:
        roots = _union_find(
            zip(*(group[endpoint].to_pylist() for endpoint in endpoints))
        )
        key_columns = {key: pa.repeat(group[key][0], len(roots)) for key in keys}
        return pa.table(
            {**key_columns, "name": list(roots), "component": list(roots.values())}
        )

    components = small_df.groupBy(*keys).applyInArrow(find_components, schema)
    return (
        components
        if large_df is None
        else components.union(
            distributed_connected_components(large_df, keys, endpoints)
        )
    )


def distributed_connected_components(
    df: DataFrame, keys: Sequence[str], endpoints: tuple[str, str]
) -> DataFrame:
    """Compute `connected_components` for groups of any size.

    Edges are rewired until every vertex points directly to its component's minimum, using the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). A path graph converges in a logarithmic number of iterations.
    """
    edges = df.select(
        *keys, F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = materialize(edges.distinct())
    vertices = edges.select(
        *keys, F.explode(F.array("high", "low")).alias("name")
    ).distinct()

    def add_min_neighbor(edges_df: DataFrame, endpoint: str) -> DataFrame:
        min_neighbors = (
            edges_df.groupBy(*keys, "high")
            .agg(F.min("low"))
            .toDF(*keys, endpoint, "smallest")
        )
        return HotKeySalter(edges_df, [*keys, endpoint]).join(
            edges_df, min_neighbors, "left"
        )

    star_edges = edges.filter(F.col("high") != F.col("low"))
    while not _is_star_forest(star_edges, keys):
        large_star_edges = materialize(
            add_min_neighbor(star_edges, "low")
            .select(*keys, "high", F.coalesce("smallest", "low").alias("low"))
            .distinct()
        )
        new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
            F.col("low")
        )
        star_edges = materialize(
            add_min_neighbor(large_star_edges, "high")
            .select(*keys, new_high.alias("high"), F.col("smallest").alias("low"))
            .distinct()
        )
    roots = star_edges.toDF(*keys, "name", "centre")
    return vertices.join(roots, [*keys, "name"], "left").select(
        *keys, "name", F.coalesce("centre", "name").alias("component")
    )


def _is_star_forest(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every vertex with an outgoing (`high` to `low`) edge has degree 1."""
    endpoints = edges.select(
        *keys, F.posexplode(F.array("low", "high")).alias("points", "name")
    )
    degrees = endpoints.groupBy(*keys, "name").agg(
        F.count("*").alias("degree"), F.max("points").alias("points")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("degree") > 1)).isEmpty()


def _union_find(edges) -> dict[str, str]:
    parent = {}

    def find_root(vertex: str) -> str:
        while parent.setdefault(vertex, vertex) != vertex:
            parent[vertex] = vertex = parent[parent[vertex]]
        return vertex

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {vertex: find_root(vertex) for vertex in parent}
