"""Tests for model training, train/test splits and evaluation metrics."""

import math
import tracemalloc
from statistics import mean

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from touchline.models import boosting, metrics, splits, trees
from touchline.models.boosting import BoostingSettings, fit_boosted_trees
from touchline.plans import features


@pytest.fixture(scope="module")
def rings(spark):
    """Build train/test points in three noisy rings. About 10% are missing `b`, all in class 2."""
    rng = np.random.default_rng(0)
    a, b, noise = rng.normal(size=(3, 6000))
    label = np.digitize(np.hypot(a, b) + 0.1 * noise, [0.9, 1.5])
    is_missing = rng.random(len(a)) < 0.1
    points = {
        "a": a,
        "b": np.where(is_missing, np.nan, b),
        "target": np.where(is_missing, 2, label),
    }
    df = spark.createDataFrame(pd.DataFrame(points).reset_index(names="key"))
    return splits.split_train_test(splits.random_holdout(df, ["key"]).checkpoint())


def holdout_accuracy(datasets, settings):
    train_df, test_df = datasets
    models = fit_boosted_trees(
        train_df, ["a", "b"], "target", ["key"], settings=settings
    )
    rows = models.transform(test_df).collect()
    return mean(row.target == int(np.argmax(row.probabilities)) for row in rows), models


def test_boosting_is_as_accurate_as_mllib_one_vs_rest(rings):
    assembler = VectorAssembler(inputCols=["a", "b"], outputCol="features")
    train_df, test_df = (
        assembler.transform(df.fillna(-9.0).coalesce(1)) for df in rings
    )
    estimator = OneVsRest(
        classifier=GBTClassifier(maxIter=10, maxDepth=6), labelCol="target"
    )
    evaluator = MulticlassClassificationEvaluator(
        labelCol="target", metricName="accuracy"
    )
    mllib_accuracy = evaluator.evaluate(
        estimator.setParallelism(3).fit(train_df).transform(test_df)
    )
    assert holdout_accuracy(rings, BoostingSettings())[0] > max(
        mllib_accuracy - 0.01, 0.88
    )


def reference_boosting_probabilities(x, labels, settings):
    """Return training probabilities from boosting on all rows with an exhaustive split search."""
    ranks = np.arange(settings.bins - 1) * len(x) // (settings.bins - 1)
    split_masks = np.concatenate(
        [column > np.sort(column)[ranks, None] for column in x.T]
    ).astype(float)
    one_hot_labels = np.eye(3)[labels]
    scores = np.zeros((len(x), 3))

    def compute_node_gain(sums):
        return (sums[..., :3] ** 2).sum(axis=-1) / (sums[..., 3] + settings.l2)

    for iteration in range(settings.iterations + 1):
        probabilities = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
        if iteration == settings.iterations:
            return probabilities
        row_stats, leaves = np.c_[one_hot_labels - probabilities, np.ones(len(x))], [
            np.arange(len(x))
        ]
        for _ in range(settings.depth):
            right_sums = np.array(
                [split_masks[:, rows] @ row_stats[rows] for rows in leaves]
            )
            parent_sums = np.array(
                [row_stats[rows].sum(axis=0, keepdims=True) for rows in leaves]
            )
            gains = (
                compute_node_gain(right_sums)
                + compute_node_gain(parent_sums - right_sums)
            ).sum(axis=0)
            best_mask = split_masks[
                np.flatnonzero(gains >= gains.max() * (1 - 1e-9))[0]
            ]
            leaves = [
                rows[best_mask[rows] == side] for rows in leaves for side in (0, 1)
            ]
        for rows in leaves:
            hessian = (probabilities[rows] * (1 - probabilities[rows])).sum(
                axis=0
            ) + settings.l2
            scores[rows] += (
                settings.learning_rate * row_stats[rows, :3].sum(axis=0) / hessian
            )


@pytest.mark.parametrize("size", [500, 5000])
def test_boosting_matches_sequential_reference(rings, size):
    train_df = rings[0].union(rings[1]).where(F.col("key") < size)
    models = fit_boosted_trees(train_df, ["a", "b"], "target", ["key"])
    scored_pdf = models.transform(train_df).toPandas()
    x = scored_pdf[["a", "b"]].fillna(-np.inf).to_numpy()
    expected = reference_boosting_probabilities(
        x, scored_pdf["target"].to_numpy(), BoostingSettings()
    )
    assert models.forests[""].leaves.shape == (600, 3, 64)
    np.testing.assert_allclose(
        np.stack(scored_pdf["probabilities"]), expected, atol=1e-6
    )


def test_fit_uses_seeded_sample_above_max_rows(rings):
    def fit_leaf_values(train_df, **options):
        settings = BoostingSettings(iterations=20, **options)
        models = fit_boosted_trees(
            train_df, ["a", "b"], "target", ["key"], settings=settings
        )
        return models.forests[""].leaves

    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(BoostingSettings.seed), "key"), 1
    )
    sampled_leaves = fit_leaf_values(rings[0].repartition(5), max_rows=700)
    assert np.array_equal(
        sampled_leaves, fit_leaf_values(rings[0].orderBy(sample_hash).limit(700))
    )


def test_fit_peak_memory_overhead_is_below_input_size():
    rng, num_rows = np.random.default_rng(0), 50_000
    feature_columns = {
        f"x{feature}": rng.normal(size=num_rows) for feature in range(40)
    }
    label_columns = {
        f"y{label}": np.arange(num_rows) % 3 == label for label in range(3)
    }
    examples = pa.table(
        feature_columns | label_columns | {"draw": rng.permutation(num_rows)}
    )
    settings = BoostingSettings(iterations=2, depth=2)
    tracemalloc.start()
    try:
        boosting._boost(*boosting._binned_sample(examples, settings), settings)
        assert tracemalloc.get_traced_memory()[1] < examples.nbytes
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("seed", range(5))
def test_best_split_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(4, 200))
    leaf_ids = rng.integers(0, 4, 200)
    x[0, :40] = -np.inf
    residuals = np.eye(3)[:, rng.integers(0, 3, 200)] - trees.softmax(
        rng.normal(size=(3, 200))
    )
    thresholds, binned = trees.compute_quantile_bins(x, 8)

    def compute_gain(feature, threshold_index):
        child_ids = 2 * leaf_ids + (x[feature] > thresholds[feature, threshold_index])
        child_residuals = [residuals[:, child_ids == child_id] for child_id in range(8)]
        return sum(
            (child.sum(axis=1) ** 2).sum() / (child.shape[1] + 6)
            for child in child_residuals
        )

    best_gain = max(compute_gain(*split) for split in np.ndindex(thresholds.shape))
    assert compute_gain(
        *trees.find_best_split(binned, 8, leaf_ids, residuals, 6.0)
    ) == pytest.approx(best_gain)


def test_stump_leaf_values_match_regularized_newton_step(spark):
    """With n rows all in one class, its leaf value is (2n/3) / (2n/9 + l2) * learning_rate."""
    train_df = spark.range(40).select(
        "id", F.lit(1.0).alias("x"), F.lit(0).alias("target")
    )
    settings = BoostingSettings(iterations=1, depth=1)
    expected = 0.07 * (2 * 40 / 3) / (2 * 40 / 9 + 6)
    forest = fit_boosted_trees(
        train_df, ["x"], "target", ["id"], settings=settings
    ).forests[""]
    assert forest.leaves[0, :, 0] == pytest.approx(
        [expected, -expected / 2, -expected / 2]
    )


def test_per_group_models_are_independent(spark):
    df = spark.range(90).select(
        "id", (F.col("id") % 3).alias("group"), F.lit(None).alias("x")
    )
    train_df = df.where("group < 2").withColumn("target", F.col("group"))
    models = fit_boosted_trees(
        train_df, ["x"], "target", ["id"], "group", BoostingSettings(iterations=50)
    )
    for row in models.transform(df).collect():
        assert (
            row.probabilities is None
            if row.group == 2
            else row.probabilities[row.group] > 0.8
        )


def test_classification_scores(spark):
    pairs = zip([0, 0, 1, 1, 1, 2], [0, 1, 1, 1, 1, 1])
    scores_df = metrics.classification_scores(
        spark.createDataFrame(pairs, ["target", "prediction"])
    )
    row = scores_df.first()
    assert row.confusion == [1, 1, 0, 0, 3, 0, 0, 1, 0]
    assert [class_scores.f1 for class_scores in row.classes] == pytest.approx(
        [2 / 3, 3 / 4, 0]
    )
    assert [class_scores.precision for class_scores in row.classes] == pytest.approx(
        [1, 3 / 5, 0]
    )
    assert (row.accuracy, row.macro_f1, row.weighted_f1) == pytest.approx(
        (2 / 3, 17 / 36, 43 / 72)
    )


def test_regression_metrics(spark):
    rows = [("a", y, y + 1.0) for y in (1, 2, 3, 4)] + [("b", 1, 3.0), ("b", 9, None)]
    scored_df = spark.createDataFrame(rows, ["group", "y", "p"])
    scores = (
        metrics.regression_metrics(scored_df, "y", "p", ["group"])
        .orderBy("group")
        .collect()
    )
    assert list(map(tuple, scores)) == [
        ("a", 4, 1.0, pytest.approx(0.2)),
        ("b", 1, 2.0, None),
    ]


def test_season_split_rejects_train_test_overlap():
    with pytest.raises(ValueError, match="2023/24"):
        splits.SeasonSplit(test_season="2023/24")
