"""Joins and filters that keep partitions balanced when keys are skewed."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from touchline.domain import FETCH_ORDER, LEAGUE_SEASON
from touchline.runtime import (
    get_broadcast_threshold,
    get_chunk_rows,
    materialize,
    get_shuffle_partitions,
    get_max_task_rows,
)

_BUCKETS_PER_TASK = 16


def chunk_id(df: DataFrame, position_col: str) -> Column:
    """Map an integer position to a chunk ID, with up to `get_chunk_rows` positions per chunk."""
    return F.expr(f"`{position_col}` div {get_chunk_rows(df.sparkSession)}")


def store_and_measure(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize `df` and return it with a flag for whether it is small enough to broadcast.

    The size estimate assumes primitive column types.
    """
    string_columns = (name for name, dtype in df.dtypes if dtype == "string")
    row_bytes = F.octet_length(F.concat_ws("", *string_columns)) + 16 * len(df.columns)
    observation = Observation()
    materialized = materialize(
        df.observe(observation, F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes"))
    )
    return materialized, observation.get["bytes"] <= get_broadcast_threshold(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the small side of a join and broadcast it if it is within the size threshold.

    Larger inputs are shuffled, leaving adaptive query execution (AQE) to handle skewed keys.
    """
    materialized, is_small = store_and_measure(df)
    return F.broadcast(materialized) if is_small else materialized


def broadcast_or_salted_join(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a per-group summary without shuffling an entire group to one task.

    The summary is broadcast if it is small enough. Otherwise the join is salted: each summary
    row is replicated per distinct `salt` in its group, so only large groups add overhead.
    """
    summary, is_small = store_and_measure(summary)
    if is_small:
        return df.join(F.broadcast(summary), list(keys), how)
    salted = df.withColumn("_salt", salt)
    replicated = salted.select(*keys, "_salt").distinct().join(summary, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


class HotKeySalter:
    """Salts a DataFrame's hot keys for joins to a lookup that is too large to broadcast.

    On first use, a single pass sums the row `weight` per hash bucket of `keys`. The bucket count
    depends on the number of shuffle partitions, not on the data. Buckets that exceed the average
    weight per task are salted, and only their lookup rows are replicated, once per salt value.
    Null keys and exact duplicates are distributed like any other rows.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], weight: Column | None = None
    ):
        self._rows, self._keys = df, list(keys)
        self._weight = F.lit(1) if weight is None else weight
        self._tasks = get_shuffle_partitions(df.sparkSession)
        typed_keys = (F.col(key).cast(df.schema[key].dataType) for key in keys)
        self._bucket = F.pmod(
            F.xxhash64(*typed_keys), F.lit(_BUCKETS_PER_TASK * self._tasks)
        )

    @cached_property
    def total(self) -> int:
        """The total weight of all rows."""
        return sum(stats.weight for stats in self._loads)

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join of `df` to `lookup`, salting hot keys.

        `df` should have a key distribution similar to the profiled data. The lookup is replicated
        for every salt value, so a mismatch affects only partition balance, never the result.
        """
        if not self._parts:
            return df.join(lookup, self._keys, how)
        map_entries = ", ".join(
            f"{bucket}L, {num_salts}" for bucket, num_salts in self._parts.items()
        )
        num_salts = F.coalesce(
            F.try_element_at(F.expr(f"map({map_entries})"), self._bucket), F.lit(1)
        )
        salted = df.withColumn("_salt", F.spark_partition_id() % num_salts)
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")

    def look_up(
        self, df: DataFrame, lookup: DataFrame, is_small: bool, how: str
    ) -> DataFrame:
        """Use a broadcast join if `is_small` (from `store_and_measure`), otherwise use `join`."""
        if is_small:
            return df.join(F.broadcast(lookup), self._keys, how)
        return self.join(df, lookup, how)

    @cached_property
    def _loads(self) -> list[Row]:
        weight = F.coalesce(F.sum(self._weight), F.lit(0))
        buckets = self._rows.groupBy(self._bucket.alias("bucket"))
        return buckets.agg(F.count("*").alias("rows"), weight.alias("weight")).collect()

    @cached_property
    def _parts(self) -> dict[int, int]:
        weight_per_task = self.total / self._tasks
        row_threshold = get_chunk_rows(self._rows.sparkSession)
        hot_buckets = (
            stats
            for stats in self._loads
            if stats.weight > weight_per_task and stats.rows > row_threshold
        )
        # Several salts can hash to the same task, so size each at a quarter of the per-task weight.
        return {
            stats.bucket: math.ceil(4 * stats.weight / weight_per_task)
            for stats in hot_buckets
        }


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to a DataFrame that may have skewed keys.

    AQE only splits a skewed join if both sides come directly from a shuffle. An aggregate that is
    already partitioned by the join keys does not, so its partitioning has to be discarded.
    """
    return lookup.hint("rebalance")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """Return the latest row per key by `order`, using partial aggregation before the shuffle."""
    value_columns = [column for column in df.columns if column not in keys]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_row.*").select(*df.columns)


def get_season_snapshot(feed: DataFrame, agg_func=F.max) -> DataFrame:
    """Return the distinct rows of each league-season's latest fetch (earliest with `F.min`)."""
    fetch_ids = feed.groupBy(*LEAGUE_SEASON).agg(agg_func("fetch_id").alias("fetch_id"))
    snapshot = broadcast_or_salted_join(
        feed, fetch_ids, fetch_ids.columns, chunk_id(feed, "pos"), "semi"
    )
    return snapshot.select(*feed.columns).distinct()


def filter_newer_fetches(feed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return feed rows whose `fetch_id` exceeds the highest in `loaded` for their league-season."""
    high_watermarks = loaded.groupBy(*LEAGUE_SEASON).agg(
        F.max("fetch_id").alias("_loaded")
    )
    joined = broadcast_or_salted_join(
        feed, high_watermarks, LEAGUE_SEASON, chunk_id(feed, "pos"), "left"
    )
    is_newer = F.isnull("_loaded") | (F.col("fetch_id") > F.col("_loaded"))
    return joined.filter(is_newer).select(*feed.columns)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups that fit in one task and oversized groups (None if there are none)."""
    group_sizes = df.groupBy(*keys).count()
    oversized_keys = group_sizes.filter(
        F.col("count") > get_max_task_rows(df.sparkSession)
    ).select(*keys)
    if oversized_keys.count() == 0:
        return df, None
    oversized_keys = broadcast_if_small(oversized_keys)
    return df.join(oversized_keys, list(keys), "anti"), df.join(
        oversized_keys, list(keys), "semi"
    )
