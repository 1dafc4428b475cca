"""Evaluate the naive baseline forecasts that a model must outperform to be useful."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.domain import (
    CUTOFFS,
    FINISH_CLASSES,
    LEAGUE_SEASON,
    TEAM_SEASON,
    TEST_SEASON,
)
from touchline.functions.football import finish_class, next_season
from touchline.models import metrics
from touchline.operators import league_tables
from touchline.operators.team_matches import HOME_FIRST_ORDER
from touchline.plans import inputs


def baseline_classification_report(
    spark: SparkSession, data_dir: str, test_season: str = TEST_SEASON
) -> DataFrame:
    """Evaluate, per league, a baseline that predicts each team's prior-season finish class.

    Teams without a prior-season rank are predicted to finish mid-table.
    """
    is_test_season = F.col("season") == test_season
    sides = inputs.load_stored_sides(spark, data_dir)
    sides = sides.filter(is_test_season | (next_season(F.col("season")) == test_season))
    teams = league_tables.with_prior_rank(league_tables.season_labels(sides)).filter(
        is_test_season
    )
    prediction = F.coalesce(
        finish_class(F.col("prior_rank")), F.lit(FINISH_CLASSES.index("mid"))
    )
    return metrics.classification_report(
        teams.withColumn("prediction", prediction), ["league"]
    )


def baseline_cutoff_f1(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[int] = CUTOFFS,
    test_season: str = TEST_SEASON,
) -> DataFrame:
    """Evaluate a baseline that treats the standings at each cutoff as final, across all leagues."""
    sides = inputs.archive_sides(spark, data_dir).filter(F.col("season") == test_season)
    labels = league_tables.season_labels(sides).select(*TEAM_SEASON, "target")
    standings = league_tables.build_cutoff_tables(sides, cutoffs, HOME_FIRST_ORDER)
    predictions = standings.withColumn("prediction", finish_class(F.col("rank"))).join(
        labels, TEAM_SEASON
    )
    predictions = metrics.with_group_placeholders(predictions, "cutoff", cutoffs)
    return metrics.classification_scores(predictions, ["cutoff"]).select(
        "cutoff", F.col("scored_rows").alias("teams"), "accuracy", "weighted_f1"
    )


def baseline_rank_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and R-squared per league-season, using prior-season rank as the prediction."""
    ranked = league_tables.season_labels(inputs.archive_sides(spark, data_dir))
    teams = league_tables.with_prior_rank(ranked)
    scores = metrics.regression_metrics(teams, "rank", "prior_rank", LEAGUE_SEASON)
    return scores.withColumnRenamed("scored_rows", "teams")
