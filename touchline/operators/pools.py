"""Pools: sets of teams that play only each other and can therefore be rated independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.graph import distributed_connected_components
from touchline.operators.skew import split_by_group_size, prepare_for_skew_join
from touchline.runtime import materialize


def split_into_pools(
    matches: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Assign a `pool` within each group, and split pools that fit in one task from oversized ones.

    A small group is a single pool. A large one, such as many amateur divisions under one league
    name, is split into connected components. The second result is None if no pool is oversized.
    """
    small_df, large_df = split_by_group_size(matches, keys)
    small_df = small_df.withColumn("pool", F.lit(""))
    if large_df is None:
        return small_df, None
    pools = distributed_connected_components(large_df, keys, ("home_team", "away_team"))
    pools = prepare_for_skew_join(pools.toDF(*keys, "home_team", "pool"))
    pooled_matches = materialize(large_df.join(pools, [*keys, "home_team"]))
    small_pools, oversized_pools = split_by_group_size(pooled_matches, [*keys, "pool"])
    return small_df.unionByName(small_pools), oversized_pools
