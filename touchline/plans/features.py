"""Build features, training tables and train/test splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.domain import CUTOFFS, TEAM_SEASON
from touchline.models import finish, splits
from touchline.operators import features, league_tables, profiling
from touchline.operators.features import (
    INSEASON_FEATURES,
    PRESEASON_FEATURES,
    PROFILE_KEY,
)
from touchline.operators.team_matches import HOME_FIRST_ORDER
from touchline.plans import inputs
from touchline.runtime import resolve_output_dir
from touchline.sources.tables import read_table, write_partitioned


def last_three_squad_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each team-season's squad value and age over its three highest match numbers."""
    return features.compute_last_n_means(inputs.archive_sides(spark, data_dir))


def recent_form(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute each team's points from its last five and last ten matches at every cutoff."""
    form = features.compute_cutoff_form(
        inputs.load_stored_sides(spark, data_dir), cutoffs
    )
    return form.select(*TEAM_SEASON, "cutoff", "matches", "form5", "form10")


def xg_diff_mean(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute each team's cumulative mean expected-goal (xG) difference at every cutoff."""
    form = features.compute_cutoff_form(
        inputs.load_stored_sides(spark, data_dir), cutoffs
    )
    return form.select(*TEAM_SEASON, "cutoff", "matches_used", "xg_diff_mean")


def preseason_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return squad value, age, previous-season rating and finish class per team-season."""
    team_matches = inputs.archive_sides(spark, data_dir)
    features_df = features.build_preseason_features(
        team_matches, inputs.estimate_side_count(spark, data_dir)
    )
    return features_df.select(*TEAM_SEASON, *PRESEASON_FEATURES, "target")


def inseason_training_table(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[int] = CUTOFFS,
    order: str = HOME_FIRST_ORDER,
) -> DataFrame:
    """Return form, xG to date, pre-season features and finish class per team-season and cutoff."""
    team_matches = inputs.archive_sides(spark, data_dir)
    features_df = features.build_inseason_features(
        team_matches, cutoffs, order, inputs.estimate_side_count(spark, data_dir)
    )
    return features_df.select(*TEAM_SEASON, "cutoff", *INSEASON_FEATURES, "target")


def finish_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numeric pre-season feature matrix, with no nulls and leakage-free team encoding."""
    examples = splits.season_holdout(preseason_training_table(spark, data_dir))
    return finish.feature_matrix(examples, PRESEASON_FEATURES)


def team_home_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate home matches by team and points total as training data for the rank model."""
    return features.build_team_home_profiles(
        read_table(spark, data_dir, "merged_matches")
    )


def season_home_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build home profiles per season, so seasons with equal points totals stay separate."""
    season_matches = inputs.scan_matches(spark, data_dir).dropna(subset="season")
    return features.build_team_home_profiles(season_matches, [*PROFILE_KEY, "season"])


def feature_points_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate squad value, age and xG difference with points in each league-season."""
    return profiling.compute_points_correlations(inputs.archive_sides(spark, data_dir))


def season_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write labelled team-seasons partitioned by split: three seasons to train, the next to test."""
    labels = league_tables.season_labels(inputs.load_stored_sides(spark, data_dir))
    split_df = splits.season_holdout(labels.select(*TEAM_SEASON, "target"))
    return write_partitioned(
        split_df, resolve_output_dir(spark, out_dir), "season_holdout", "split"
    )


def random_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 40
) -> DataFrame:
    """Write the home profile keys partitioned by a random 70/30 train/test split."""
    profiles = team_home_profile(spark, data_dir).select(*PROFILE_KEY)
    split_df = splits.random_holdout(profiles, PROFILE_KEY, seed=seed)
    return write_partitioned(
        split_df, resolve_output_dir(spark, out_dir), "random_holdout", "split"
    )
