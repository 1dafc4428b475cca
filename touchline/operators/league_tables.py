"""League tables computed from team-matches, and the labels and ratings derived from rank."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.domain import CUTOFFS, FINISH_CLASSES, LEAGUE_SEASON, TEAM_SEASON
from touchline.functions.football import (
    finish_class,
    next_season,
    rank_rating,
    season_label,
    start_year,
)
from touchline.operators.ordering import rank_rows
from touchline.operators.team_matches import STORED_ORDER, get_matches_by_cutoff


def season_points(team_matches: DataFrame) -> DataFrame:
    """Compute `matches` and `points_total` for each team-season."""
    return team_matches.groupBy(*TEAM_SEASON).agg(
        F.count("*").alias("matches"), F.sum("points").alias("points_total")
    )


def compute_season_records(team_matches: DataFrame) -> DataFrame:
    """Compute each team-season's wins, draws, losses, goals and points.

    A match with a missing score counts as `unscored` and adds no goals.
    """
    score = F.col("score")
    score_against = F.col("score_against")
    has_scores = score.isNotNull() & score_against.isNotNull()
    return team_matches.groupBy(*TEAM_SEASON).agg(
        F.count("*").alias("matches"),
        F.count_if(score > score_against).alias("wins"),
        F.count_if(score == score_against).alias("draws"),
        F.count_if(score < score_against).alias("losses"),
        F.count_if(~has_scores).alias("unscored"),
        F.sum(F.when(has_scores, score).otherwise(0)).alias("goals_for"),
        F.sum(F.when(has_scores, score_against).otherwise(0)).alias("goals_against"),
        F.sum("points").alias("points_total"),
        F.sum(F.col("points") * F.col("is_home")).alias("home_points"),
    )


def add_season_rank(
    teams: DataFrame,
    points_column: str = "points_total",
    keys: Sequence[str] = LEAGUE_SEASON,
) -> DataFrame:
    """Add `rank`, 1 to n by descending points within each group. Ties are broken by team name."""
    ranked_df = rank_rows(
        teams, keys, [points_column, "team"], "rank", descending=[points_column]
    )
    return ranked_df.withColumn("rank", F.col("rank").cast("int"))


def season_labels(team_matches: DataFrame, top: int = 5, bottom: int = 18) -> DataFrame:
    """Return each team-season's `matches`, `points_total`, `rank` and finish class `target`."""
    ranked_df = add_season_rank(season_points(team_matches))
    return ranked_df.withColumn("target", finish_class(F.col("rank"), top, bottom))


def build_cutoff_tables(
    team_matches: DataFrame, cutoffs: Sequence[int] = CUTOFFS, order: str = STORED_ORDER
) -> DataFrame:
    """Build each league table as of every team's first `cutoff` matches."""
    cutoff_points = (
        get_matches_by_cutoff(team_matches, cutoffs, order)
        .groupBy(*LEAGUE_SEASON, "cutoff", "team")
        .agg(F.count("*").alias("matches"), F.sum("points").alias("points"))
    )
    return add_season_rank(cutoff_points, "points", [*LEAGUE_SEASON, "cutoff"])


def compute_starting_ratings(ranked_df: DataFrame) -> DataFrame:
    """Convert each team's rank to its `elo_start` rating for the following `season`."""
    return ranked_df.select(
        "league",
        F.col("season").alias("prior_season"),
        "team",
        next_season(F.col("season")).alias("season"),
        F.col("rank").alias("prior_rank"),
        rank_rating(F.col("rank")).alias("elo_start"),
    )


def with_prior_rank(ranked_df: DataFrame) -> DataFrame:
    """Add the team's rank in the same league exactly one season earlier, or null if absent."""
    year = start_year(F.col("season"))
    dated_df = ranked_df.withColumn(
        "_year", F.when(season_label(year) == F.col("season"), year)
    )
    prior_year_window = (
        Window.partitionBy("league", "team").orderBy("_year").rangeBetween(-1, -1)
    )
    prior_rank = F.when(F.isnotnull("_year"), F.max("rank").over(prior_year_window))
    return dated_df.withColumn("prior_rank", prior_rank).drop("_year")


def count_class_transitions(labels: DataFrame) -> DataFrame:
    """Count finish class transitions into each season, across all leagues.

    Teams entering or leaving a league transition from or to `absent`. A league is included only
    where it has data for both seasons.
    """

    def get_class_name(column: str) -> Column:
        return F.coalesce(
            F.get(F.lit(list(FINISH_CLASSES)), F.col(column)), F.lit("absent")
        )

    current_df = labels.select(*TEAM_SEASON, F.col("target").alias("after"))
    prior_df = current_df.withColumn("season", next_season(F.col("season"))).toDF(
        *TEAM_SEASON, "before"
    )
    window = Window.partitionBy(*LEAGUE_SEASON)
    has_both_seasons = (F.count("before").over(window) > 0) & (
        F.count("after").over(window) > 0
    )
    return (
        prior_df.join(current_df, TEAM_SEASON, "full")
        .groupBy(*LEAGUE_SEASON, "before", "after")
        .count()
        .withColumn("has_both", has_both_seasons)
        .filter("has_both")
        .withColumns(
            {
                "from_class": get_class_name("before"),
                "to_class": get_class_name("after"),
            }
        )
        .groupBy("season", "from_class", "to_class")
        .agg(F.sum("count").alias("teams"))
    )
