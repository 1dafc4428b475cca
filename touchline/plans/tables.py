"""League tables, team ratings and summary reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.domain import CUTOFFS, LEAGUE_SEASON, TEAM_SEASON
from touchline.operators import elo, league_tables, profiling, strength
from touchline.operators.ordering import top_n_per_group, take_ordered
from touchline.operators.team_matches import add_match_numbers, add_running_points
from touchline.plans import inputs
from touchline.sources.tables import read_table


def team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team and archived match, with both teams' stats and a match number."""
    numbered_df = add_match_numbers(
        inputs.archive_sides(spark, data_dir).drop("opponent", "points")
    )
    leading_columns = ["is_home", *TEAM_SEASON, "match_no"]
    stat_columns = numbered_df.drop("position", *leading_columns).columns
    return numbered_df.select(
        F.col("position").alias("seq"), *leading_columns, *stat_columns
    )


def running_match_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points per match, the running total and five-match form for each team-season."""
    return add_running_points(inputs.load_stored_sides(spark, data_dir)).select(
        *LEAGUE_SEASON,
        F.col("position").alias("id"),
        *(
            "is_home",
            "team",
            "opponent",
            "match_no",
            "points",
            "running_points",
            "form5",
        ),
    )


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season record and points from the stored matches."""
    return league_tables.compute_season_records(
        inputs.load_stored_sides(spark, data_dir)
    )


def season_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's teams by points and label them top five, mid-table or relegation zone."""
    return league_tables.season_labels(inputs.load_stored_sides(spark, data_dir)).drop(
        "matches"
    )


def prior_season_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's final rank as its starting rating for the following season."""
    return league_tables.compute_starting_ratings(season_labels(spark, data_dir))


def cutoff_league_tables(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Build league tables from every team's first N stored matches, for each N in `cutoffs`."""
    return league_tables.build_cutoff_tables(
        inputs.load_stored_sides(spark, data_dir), cutoffs
    )


def finish_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count team transitions between finish classes from one season to the next."""
    labels_df = league_tables.season_labels(inputs.archive_sides(spark, data_dir))
    return league_tables.count_class_transitions(labels_df)


def elo_match_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's start- and end-of-season Elo ratings from all stored results."""
    return elo.compute_elo_ratings(read_table(spark, data_dir, "match_stats"))


def opponent_adjusted_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's expected-goal difference, adjusted for opponent strength."""
    return strength.compute_opponent_adjusted_xg(
        read_table(spark, data_dir, "match_stats")
    )


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived team-matches per team-season, per season and overall."""
    return profiling.compute_coverage_counts(
        inputs.archive_sides(spark, data_dir, named_only=False)
    )


def first_team_season_counts(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the first team-season match counts by key, as a deterministic post-load spot check."""
    counts_df = league_tables.season_points(
        inputs.load_stored_sides(spark, data_dir)
    ).drop("points_total")
    return take_ordered(counts_df, TEAM_SEASON, count)


def first_team_matches(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the home-team rows of each league's first archived matches, as a spot check."""
    home_df = (
        inputs.archive_sides(spark, data_dir)
        .filter(F.col("is_home") == 1)
        .drop("is_home")
    )
    first_matches_df = top_n_per_group(
        home_df, ["league"], ["position"], count, "place"
    )
    return first_matches_df.select(
        "league",
        "place",
        F.col("position").alias("seq"),
        *home_df.drop("league", "position", "opponent", "points").columns,
    )
