"""Rank model: a random forest that predicts a team's final rank from its home profile."""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.models.table_forest import fit_table_forest
from touchline.operators.features import PROFILE_KEY, PROFILE_MEANS
from touchline.runtime import heap_bytes, materialize

logger = logging.getLogger(__name__)

RANK_FEATURES = ["points_home", *PROFILE_MEANS, "goal_difference_home"]

# Every task sends statistics for all active tree nodes, so fewer, larger tasks are more efficient.
_MIN_TASK_ROWS = 1_000
_MAX_TASK_ROWS = 250_000
_MIN_TASKS = 8

# Memory per tree node while MLlib trains, converts and serializes a forest.
_NODE_BYTES = 600
# Each running task deserializes its own forest, and a loaded model may coexist with the fitted one.
_FORESTS_PER_HEAP = 8
# MLlib resends the partial trees for each node group, so larger forests are slow at any heap size.
_MAX_MLLIB_BYTES = 512 * 2**20


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. The default `depth` is the maximum that MLlib supports."""

    trees: int = 100
    depth: int = 30
    seed: int = 40


def fit_rank_regressor(
    train_df: DataFrame,
    features: Sequence[str] = RANK_FEATURES,
    keys: Sequence[str] = PROFILE_KEY,
    settings: ForestSettings = ForestSettings(),
) -> PipelineModel:
    """Fit a random forest to predict `rank_home`, considering all features at every split.

    Bootstrap sampling depends on row order, so rows are first partitioned and sorted by `keys`.
    A forest too large for MLlib falls back to a `TableForest`, trained on all rows with the same
    settings. Both implementations are deterministic, though they draw different samples.
    If `train_df` is empty, the model predicts null.
    """
    num_rows = train_df.count()
    if num_rows == 0:
        null_prediction_sql = (
            "SELECT *, CAST(NULL AS DOUBLE) AS predicted_rank FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=null_prediction_sql)])

    num_partitions = max(
        min(_MIN_TASKS, num_rows // _MIN_TASK_ROWS),
        math.ceil(num_rows / _MAX_TASK_ROWS),
    )
    sorted_df = materialize(
        _replace_non_finite(train_df)
        .repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
    )
    if not _fits_mllib(train_df.sparkSession, num_rows, settings):
        logger.info(
            "a forest of `depth` %s on %s rows is kept as a table",
            settings.depth,
            num_rows,
        )
        column_args = (features, "rank_home", keys, "predicted_rank")
        return PipelineModel(
            [fit_table_forest(sorted_df, *column_args, **asdict(settings))]
        )

    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    forest = RandomForestRegressor(
        featuresCol="_features",
        labelCol="rank_home",
        predictionCol="predicted_rank",
        numTrees=settings.trees,
        maxDepth=settings.depth,
        featureSubsetStrategy="all",
        seed=settings.seed,
        cacheNodeIds=True,
    )
    return Pipeline(stages=[assembler, forest]).fit(sorted_df)


def predict_rank(
    model: PipelineModel, df: DataFrame, name: str = "predicted_rank"
) -> DataFrame:
    """Add the predicted rank as column `name`, without rounding or clipping."""
    scored_df = model.transform(_replace_non_finite(df)).drop("_features")
    return scored_df.withColumnRenamed("predicted_rank", name)


def save_model(model: PipelineModel, path: str) -> None:
    """Save the forest and its feature order, overwriting any existing model at `path`."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def _fits_mllib(spark: SparkSession, rows: int, settings: ForestSettings) -> bool:
    """Return whether the estimated forest size is within the MLlib memory budget.

    Deep trees grow with the data: up to one leaf for each of the ~63% of rows that a tree samples.
    """
    max_nodes = 2 * settings.trees * min(2**settings.depth, math.ceil(0.632 * rows))
    return max_nodes * _NODE_BYTES <= min(
        heap_bytes(spark) // _FORESTS_PER_HEAP, _MAX_MLLIB_BYTES
    )


def _replace_non_finite(df: DataFrame) -> DataFrame:
    """Clip double columns to +/-1e300, because MLlib rejects infinity and NaN.

    Spark sorts NaN last, so it maps to the upper bound. The clipped values split the same way.
    """

    def clip(value: Column) -> Column:
        return (
            F.when(value > 1e300, 1e300).when(value < -1e300, -1e300).otherwise(value)
        )

    return df.withColumns(
        {name: clip(df[name]) for name, dtype in df.dtypes if dtype == "double"}
    )
