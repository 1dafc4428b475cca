"""Finish model: classify a team's final position as top five, mid-table or relegation zone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.domain import FINISH_CLASSES, LEAGUE_SEASON, TEAM_SEASON
from touchline.models.boosting import BoostedModels, BoostingSettings, fit_boosted_trees
from touchline.models.metrics import classification_scores, with_group_placeholders
from touchline.models.splits import TEST, TRAIN, split_train_test
from touchline.operators.ordering import top_n_per_group
from touchline.runtime import materialize

PROBABILITY_COLUMNS = [f"p_{name}" for name in FINISH_CLASSES]
TEAM_ENCODING_COLUMNS = [f"team_{name}" for name in FINISH_CLASSES]


def encode_teams(
    examples_df: DataFrame, by: str | None = None, smoothing: float = 1.0
) -> DataFrame:
    """Add `TEAM_ENCODING_COLUMNS`: each team's class frequencies over its prior training seasons.

    This target encoding uses ordered target statistics (Prokhorenkova et al., NeurIPS 2018). It
    needs three columns for any number of teams and never leaks the row's own target or that of a
    test row. A uniform prior worth `smoothing` seasons prevents overconfidence on short histories.
    """
    team_window = Window.partitionBy("league", "team", *([by] if by else []))
    history_window = team_window.orderBy("season").rowsBetween(
        Window.unboundedPreceding, -1
    )
    train_target = F.when(F.col("split") == TRAIN, F.col("target"))
    smoothed_count = F.count(train_target).over(history_window) + smoothing
    prior = smoothing / len(TEAM_ENCODING_COLUMNS)
    return examples_df.withColumns(
        {
            name: (F.count_if(train_target == label).over(history_window) + prior)
            / smoothed_count
            for label, name in enumerate(TEAM_ENCODING_COLUMNS)
        }
    )


def feature_matrix(examples_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build input for any numeric model: non-null doubles, with the team encoded as `team_code`.

    Nulls are imputed as the column minimum minus 1, so that they sort below all other values.
    """
    encoded_df = materialize(encode_teams(examples_df))
    min_values = encoded_df.agg(
        *(F.min(name).cast("double") for name in features)
    ).first()
    imputed_cols = [
        F.coalesce(
            F.col(name).cast("double"), F.lit(0.0 if minimum is None else minimum - 1)
        ).alias(name)
        for name, minimum in zip(features, min_values)
    ]
    team_code = F.array(*TEAM_ENCODING_COLUMNS).alias("team_code")
    return encoded_df.select(*TEAM_SEASON, "split", *imputed_cols, team_code, "target")


def fit_finish_classifier(
    train_df: DataFrame,
    features: Sequence[str],
    by: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedModels:
    """Fit one model per value of `by` to predict `target` from `features` and the team encoding."""
    return fit_boosted_trees(
        train_df,
        [*features, *TEAM_ENCODING_COLUMNS],
        "target",
        TEAM_SEASON,
        by,
        settings,
    )


def predict_finish(models: BoostedModels, encoded_df: DataFrame) -> DataFrame:
    """Add `PROBABILITY_COLUMNS` and their argmax as `prediction`. Ties go to the lowest class."""
    probs = F.col("_chances")
    predicted_class = (F.array_position(probs, F.array_max(probs)) - 1).cast("int")
    columns = {"prediction": predicted_class} | {
        name: probs[i] for i, name in enumerate(PROBABILITY_COLUMNS)
    }
    return (
        models.transform(encoded_df, "_chances").withColumns(columns).drop("_chances")
    )


def forecast_finish(
    examples_df: DataFrame,
    features: Sequence[str],
    by: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit on the training split and return the test split with predictions."""
    train_df, test_df = split_train_test(materialize(encode_teams(examples_df, by)))
    return predict_finish(
        fit_finish_classifier(train_df, features, by, settings), test_df
    )


def backtest(
    examples_df: DataFrame,
    features: Sequence[str],
    by: str,
    folds: Sequence,
    settings: BoostingSettings = BoostingSettings(),
    **extra_exprs: Column,
) -> DataFrame:
    """Fit and evaluate a separate model for each of the `folds`, which are values of `by`.

    Returns one row per fold with `train_rows`, `test_rows`, `confusion`, `weighted_f1` and each of
    `extra_exprs` summed over the test rows. The metrics are null if either split is empty.
    """
    train_df, test_df = split_train_test(materialize(encode_teams(examples_df, by)))
    scored_df = predict_finish(
        fit_finish_classifier(train_df, features, by, settings), test_df
    )
    is_test = F.col("split") == TEST
    metrics_df = classification_scores(
        with_group_placeholders(
            scored_df.unionByName(train_df, allowMissingColumns=True), by, folds
        ),
        [by],
        train_rows=F.count_if(~is_test),
        test_rows=F.count_if(is_test),
        **{
            name: F.sum(F.when(is_test, expr).otherwise(0))
            for name, expr in extra_exprs.items()
        },
    )
    has_predictions = F.col("scored_rows") > 0
    metric_cols = (
        F.when(has_predictions, F.col(name)).alias(name)
        for name in ("confusion", "weighted_f1")
    )
    return metrics_df.select(by, "train_rows", "test_rows", *extra_exprs, *metric_cols)


def top_k_forecast(scored_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` teams with the highest `p_top5` per league-season, ranked in `place`."""
    return top_n_per_group(
        scored_df, LEAGUE_SEASON, [F.desc("p_top5"), "team"], k, "place"
    )
