"""Finish class forecasts and backtests."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.domain import (
    CUTOFFS,
    LEAGUE_SEASON,
    RUNNING_SEASON,
    TEAM_SEASON,
    TEST_SEASON,
    TRAIN_SEASONS,
)
from touchline.models import finish, metrics, splits
from touchline.models.boosting import BoostingSettings
from touchline.models.finish import PROBABILITY_COLUMNS
from touchline.models.splits import SeasonSplit
from touchline.operators import squads
from touchline.operators.features import (
    INSEASON_FEATURES,
    PRESEASON_FEATURES,
    build_preseason_features,
)
from touchline.operators.team_matches import STORED_ORDER, team_matches
from touchline.plans import inputs
from touchline.plans.features import inseason_training_table, preseason_training_table
from touchline.runtime import materialize, resolve_output_dir, run_concurrently
from touchline.sources.season_table import write_by_league
from touchline.sources.tables import read_table, write_table


def preseason_finish_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seasons: SeasonSplit = SeasonSplit(),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Forecast each team's finish (top five, mid-table or relegation) from pre-season features.

    Writes the forecast, the underlying team-match counts, a classification report and the ten
    teams per league most likely to finish in the top five.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    team_matches = inputs.archive_sides(spark, data_dir)
    features_df = build_preseason_features(
        team_matches, inputs.estimate_side_count(spark, data_dir)
    )
    examples = splits.season_holdout(features_df, seasons)
    predictions = finish.forecast_finish(
        examples, PRESEASON_FEATURES, settings=settings
    )
    predictions = predictions.select(
        *TEAM_SEASON, "target", "prediction", *PROBABILITY_COLUMNS
    )
    forecast = write_table(predictions, out_dir, "finish_forecast")

    # Rows with a null team are league-season subtotals.
    grouped = features_df.groupingSets([LEAGUE_SEASON, TEAM_SEASON], *TEAM_SEASON)
    reports = {
        "team_match_counts": grouped.agg(F.sum("matches").alias("team_matches")),
        "classification_report": metrics.classification_report(forecast),
        "top_ten": finish.top_k_forecast(forecast),
    }
    run_concurrently(
        spark,
        *(partial(write_table, df, out_dir, name) for name, df in reports.items())
    )
    return forecast.drop("season")


def top_ten_forecast(
    spark: SparkSession,
    data_dir: str,
    seasons: SeasonSplit = SeasonSplit(),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Return the ten teams per league with the highest pre-season top-five probability."""
    top_teams = finish.top_k_forecast(
        _build_preseason_forecast(spark, data_dir, seasons, settings)
    )
    return top_teams.select("league", "place", "team", *PROBABILITY_COLUMNS)


def preseason_classification_report(
    spark: SparkSession,
    data_dir: str,
    seasons: SeasonSplit = SeasonSplit(),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Compute precision, recall and F1 of the pre-season forecast for each finish class."""
    return metrics.class_scores(
        _build_preseason_forecast(spark, data_dir, seasons, settings)
    )


def forecast_calibration(
    spark: SparkSession,
    data_dir: str,
    seasons: SeasonSplit = SeasonSplit(),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Measure the calibration of pre-season probabilities in bins of ten percentage points."""
    forecast = _build_preseason_forecast(spark, data_dir, seasons, settings)
    return metrics.calibration(forecast, PROBABILITY_COLUMNS)


def season_walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    test_seasons: Sequence[str] = (*TRAIN_SEASONS[1:], TEST_SEASON),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Backtest the pre-season forecast on each test season, training only on earlier seasons."""
    folds = splits.walk_forward(preseason_training_table(spark, data_dir), test_seasons)
    return finish.backtest(
        folds, PRESEASON_FEATURES, "test_season", test_seasons, settings
    )


def inseason_finish_probabilities(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[int] = CUTOFFS,
    seasons: SeasonSplit = SeasonSplit(),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Predict each team's finish probabilities at every cutoff of the test season."""
    examples = splits.season_holdout(
        inseason_training_table(spark, data_dir, cutoffs), seasons
    )
    return finish.forecast_finish(
        examples, INSEASON_FEATURES, "cutoff", settings
    ).select(
        "league",
        "team",
        "cutoff",
        "form5",
        "form10",
        "target",
        "prediction",
        *PROBABILITY_COLUMNS
    )


def inseason_cutoff_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[int] = CUTOFFS,
    seasons: SeasonSplit = SeasonSplit(),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Backtest the finish forecast at each cutoff (5, 10, ... matches) and write the metrics."""
    examples = splits.season_holdout(
        inseason_training_table(spark, data_dir, cutoffs), seasons
    )
    metrics_df = materialize(
        finish.backtest(examples, INSEASON_FEATURES, "cutoff", cutoffs, settings)
    )
    report = metrics_df.withColumn(
        "mean_f1", metrics_df.agg(F.avg("weighted_f1")).scalar()
    )
    return write_table(report, resolve_output_dir(spark, out_dir), "cutoff_backtest")


def stored_order_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[int] = CUTOFFS,
    seasons: SeasonSplit = SeasonSplit(),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Run the cutoff backtest in stored match order to avoid leakage from later home matches."""
    features_df = inseason_training_table(spark, data_dir, cutoffs, STORED_ORDER)
    examples = splits.season_holdout(features_df, seasons)
    metrics_df = finish.backtest(
        examples,
        INSEASON_FEATURES,
        "cutoff",
        cutoffs,
        settings,
        test_form10=F.col("form10"),
    )
    return metrics_df.drop("train_rows")


def running_season_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seasons: SeasonSplit = SeasonSplit((*TRAIN_SEASONS, TEST_SEASON), RUNNING_SEASON),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train on all completed seasons and write the current season's forecast by league."""
    match_stats = read_table(spark, data_dir, "match_stats")
    matches = squads.join_squad_values(
        match_stats, inputs.load_current_squads(spark, data_dir)
    )
    features_df = build_preseason_features(
        team_matches(matches), 2 * match_stats.count()
    )
    examples = splits.season_holdout(features_df, seasons)
    forecast = finish.forecast_finish(
        examples, PRESEASON_FEATURES, settings=settings
    ).select("league", "team", "elo_start", "prediction", *PROBABILITY_COLUMNS)
    out_dir = resolve_output_dir(spark, out_dir)
    return write_by_league(
        materialize(forecast), out_dir, "running_season_forecast", ["team"]
    )


def _build_preseason_forecast(
    spark: SparkSession, data_dir: str, seasons: SeasonSplit, settings: BoostingSettings
) -> DataFrame:
    examples = splits.season_holdout(preseason_training_table(spark, data_dir), seasons)
    return finish.forecast_finish(examples, PRESEASON_FEATURES, settings=settings)
