"""Join team-season attributes to matches for the home and away teams."""

from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from touchline.domain import LEAGUE_SEASON, TEAM_SEASON
from touchline.operators.skew import HotKeySalter, store_and_measure
from touchline.runtime import preferring


def allow_subset_key_partitioning(spark: SparkSession) -> AbstractContextManager:
    """Allow joins executed in this context to reuse partitioning on a subset of the join keys."""
    return preferring(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def join_team_lookup(
    matches: DataFrame,
    teams: DataFrame,
    column_mappings: Mapping[str, Mapping[str, str]],
    chunk: str | None = None,
) -> DataFrame:
    """Left-join `teams`, which must have one row per team-season, once for each side.

    `column_mappings` maps source columns to output names for each side. If `teams` is too large
    to broadcast, hot keys are salted, including null team names.

    Matches already partitioned by league, season and a bounded-size `chunk` need no salting. Team
    rows are replicated to the chunks that use them, and under `allow_subset_key_partitioning` the
    matches are not reshuffled.
    """
    required_columns = dict.fromkeys(
        column for renames in column_mappings.values() for column in renames
    )
    teams, is_small = store_and_measure(teams.select(*TEAM_SEASON, *required_columns))
    enriched = matches
    for side, renames in column_mappings.items():
        join_keys = [*LEAGUE_SEASON, f"{side}_team"]
        lookup = teams.select(*TEAM_SEASON, *renames).toDF(
            *join_keys, *renames.values()
        )
        if chunk and not is_small:
            chunk_lookup = (
                matches.select(*join_keys, chunk).distinct().join(lookup, join_keys)
            )
            copartitioned = chunk_lookup.repartition(*LEAGUE_SEASON, chunk).hint(
                "shuffle_hash"
            )
            joined = enriched.join(copartitioned, [*join_keys, chunk], "left")
        else:
            joined = HotKeySalter(matches, join_keys).look_up(
                enriched, lookup, is_small, "left"
            )
        enriched = joined.select(*enriched.columns, *renames.values())
    return enriched
