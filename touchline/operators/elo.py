"""Elo ratings, updated match by match and carried across seasons."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.domain import MATCH_KEY, TEAM_SEASON
from touchline.operators.ordering import number_rows
from touchline.operators.pools import split_into_pools
from touchline.operators.results import TEAM_COLUMNS
from touchline.runtime import materialize, scratch_folder, get_max_task_rows
from touchline.sources.files import find_first_visible_entry
from touchline.sources.tables import empty_table, read_with_schema, write_partitioned

_RATING_COLUMNS = ["matches", "rating_start", "rating_end"]
_RATINGS_SCHEMA = """
    league string, season string, team string, matches bigint, rating_start double,
    rating_end double"""
_POOL_KEY = ["league", "pool"]
_NEVER = -1


def compute_elo_ratings(
    matches: DataFrame, initial: float = 1500.0, k_factor: float = 20.0
) -> DataFrame:
    """Compute each team-season's rating before its first and after its last valid match.

    Valid matches have two different teams and both scores, and are applied in season and `id`
    order. Updates are sequential only within a pool of teams, so pools are processed in parallel.
    """
    home = F.col("home_score")
    away = F.col("away_score")
    result = (
        F.when(home > away, 1.0).when(home == away, 0.5).otherwise(0.0).alias("result")
    )
    valid_matches = matches.filter(
        (F.col("home_team") != F.col("away_team")) & home.isNotNull() & away.isNotNull()
    ).select(*MATCH_KEY, "home_team", "away_team", result)

    def replay_pool(pool: pa.Table) -> pa.Table:
        return _replay(pool, {}, initial, k_factor)

    pools, oversized_pools = split_into_pools(valid_matches, ["league"])
    ratings = pools.groupBy(*_POOL_KEY).applyInArrow(replay_pool, _RATINGS_SCHEMA)
    if oversized_pools is None:
        return ratings
    return ratings.unionByName(_replay_in_slices(oversized_pools, initial, k_factor))


def _replay(
    matches: pa.Table, ratings: dict[str, float], initial: float, k_factor: float
) -> pa.Table:
    """Update `ratings` in place from one league's matches and return one row per team-season."""
    ordered = matches.sort_by([("season", "ascending"), ("id", "ascending")])
    columns = (
        _column_to_list(ordered, name)
        for name in ("season", "home_team", "away_team", "result")
    )
    season_stats = {}
    for season, home, away, result in zip(*columns):
        home_before = ratings.get(home, initial)
        away_before = ratings.get(away, initial)
        delta = k_factor * (
            result - 1 / (1 + 10 ** ((away_before - home_before) / 400))
        )
        ratings[home], ratings[away] = home_before + delta, away_before - delta
        for team, prior_rating in ((home, home_before), (away, away_before)):
            match_count, rating_start, _ = season_stats.get(
                (season, team), (0, prior_rating, None)
            )
            season_stats[season, team] = (match_count + 1, rating_start, ratings[team])
    league = matches["league"][0].as_py()
    rows = [(league, *key, *stats) for key, stats in season_stats.items()]
    return pa.table(list(map(list, zip(*rows))), [*TEAM_SEASON, *_RATING_COLUMNS])


def _column_to_list(table: pa.Table, column: str) -> list:
    return table[column].to_numpy().tolist()


def _replay_in_slices(matches: DataFrame, initial: float, k_factor: float) -> DataFrame:
    """Compute ratings for pools too large for one task, with the same result as a single pass.

    Each pool is split into slices of consecutive matches, and step n processes the nth slice of
    every pool once. Rating state is partitioned by the step in which each team next plays, so a
    step reads only its own matches and ratings, and the cost is linear in the number of matches.
    """
    spark = matches.sparkSession
    numbered_df = number_rows(matches, _POOL_KEY, ["season", "id"], "number")
    step_expr = F.expr(f"(number - 1) div {get_max_task_rows(spark)}")
    team_window = Window.partitionBy("league", "team").orderBy("step")

    def replay_slice(slice_matches: pa.Table, state: pa.Table) -> pa.Table:
        ratings = dict(
            zip(_column_to_list(state, "team"), _column_to_list(state, "rating_end"))
        )
        return _replay(slice_matches, ratings, initial, k_factor)

    with scratch_folder(spark) as scratch_dir:
        sliced_df = numbered_df.withColumn("step", step_expr).hint("rebalance", "step")
        staged_df = write_partitioned(sliced_df, scratch_dir, "games", "step")
        teams = staged_df.select(
            *_POOL_KEY, "step", F.explode(F.array(*TEAM_COLUMNS)).alias("team")
        ).distinct()
        teams = teams.withColumn(
            "next_step", F.lead("step", default=_NEVER).over(team_window)
        )
        teams = write_partitioned(
            teams.hint("rebalance", "step"), scratch_dir, "players", "step"
        )

        schema = StructType.fromDDL(f"{_RATINGS_SCHEMA}, pool string, step bigint")
        state_path = f"{scratch_dir}/rated"
        for step in range(staged_df.agg(F.max("step")).first()[0] + 1):
            is_current, partition_path = (
                F.col("step") == step,
                f"{state_path}/next_step={step}",
            )
            has_state = find_first_visible_entry(spark, partition_path) is not None
            state_df = (
                read_with_schema(spark, partition_path, schema)
                if has_state
                else empty_table(spark, schema)
            )
            cogrouped = (
                staged_df.filter(is_current)
                .groupBy(*_POOL_KEY)
                .cogroup(state_df.groupBy(*_POOL_KEY))
            )
            step_ratings = cogrouped.applyInArrow(replay_slice, _RATINGS_SCHEMA)
            _write_rating_state(
                step_ratings.join(teams.filter(is_current), ["league", "team"]),
                state_path,
            )
        return materialize(
            read_with_schema(spark, state_path, schema)
            .groupBy(*TEAM_SEASON)
            .agg(
                F.sum("matches").alias("matches"),
                F.min_by("rating_start", "step").alias("rating_start"),
                F.max_by("rating_end", "step").alias("rating_end"),
            )
        )


def _write_rating_state(lines: DataFrame, path: str) -> None:
    """Append a step's ratings. Only a team's latest season in the slice feeds a later step."""
    is_latest = F.col("season") == F.max("season").over(
        Window.partitionBy("league", "team")
    )
    state_df = lines.withColumn(
        "next_step", F.when(is_latest, F.col("next_step")).otherwise(_NEVER)
    )
    state_df.write.mode("append").partitionBy("next_step").parquet(path)
