"""Train, save and apply the regression model that predicts a team's final rank."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.models import metrics, rank, splits
from touchline.models.rank import ForestSettings
from touchline.operators.features import PROFILE_KEY
from touchline.plans.features import team_home_profile
from touchline.runtime import materialize, resolve_output_dir
from touchline.sources.tables import write_table

logger = logging.getLogger(__name__)


def final_rank_regression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and save the rank model on 70% of the home profiles, and evaluate it on the rest.

    Returns every profile with its split, `predicted_rank` (test rows only), `mae` and `r2`.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    profiles, model = _train_and_save(spark, data_dir, out_dir, settings)
    train, test = splits.split_train_test(profiles)
    predictions = materialize(rank.predict_rank(model, test))
    metrics_df = metrics.regression_metrics(predictions, "rank_home", "predicted_rank")
    metrics_df = metrics_df.withColumn("profiles", profiles.agg(F.count("*")).scalar())
    report = write_table(metrics_df, out_dir, "rank_model_metrics").first()
    logger.info(
        "rank model: %s profiles, MAE %s, R2 %s", report.profiles, report.mae, report.r2
    )
    return predictions.unionByName(train, allowMissingColumns=True).select(
        *PROFILE_KEY,
        *("rank_home", "split", "predicted_rank"),
        *(F.lit(report[name]).cast("double").alias(name) for name in ("mae", "r2")),
    )


def score_profiles(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each home profile's predicted rank using the model previously saved in `out_dir`."""
    model = rank.load_model(_model_path(out_dir))
    predictions = rank.predict_rank(model, team_home_profile(spark, data_dir))
    return write_table(
        predictions.select(*PROFILE_KEY, "predicted_rank"), out_dir, "profile_ranks"
    )


def score_with_saved_rank_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train, save and reload a model, then write both versions' predictions for every profile."""
    out_dir = resolve_output_dir(spark, out_dir)
    profiles, fitted_model = _train_and_save(spark, data_dir, out_dir, settings)
    loaded_model = rank.load_model(_model_path(out_dir))
    predictions = rank.predict_rank(
        loaded_model, rank.predict_rank(fitted_model, profiles, "fitted_rank")
    )
    predictions = predictions.select(
        *PROFILE_KEY, "rank_home", "fitted_rank", "predicted_rank"
    )
    return write_table(predictions, out_dir, "rank_scores")


def _train_and_save(
    spark: SparkSession, data_dir: str, out_dir: str, settings: ForestSettings
) -> tuple[DataFrame, PipelineModel]:
    profiles = team_home_profile(spark, data_dir)
    split_df = materialize(
        splits.random_holdout(profiles, PROFILE_KEY, seed=settings.seed)
    )
    model = rank.fit_rank_regressor(
        splits.split_train_test(split_df)[0], settings=settings
    )
    rank.save_model(model, _model_path(out_dir))
    return split_df, model


def _model_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/rank_model"
