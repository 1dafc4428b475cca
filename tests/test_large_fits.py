"""Tests that fits too large for one task use every row and match the trees of a single-task fit."""

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, records
from touchline.catalog import discover_jobs
from touchline.models import block_boosting, boosting, patterns, trees
from touchline.models.boosting import BoostingSettings, fit_boosted_trees
from touchline.runtime import FIT_PATTERNS_CONF, SORT_ROWS_CONF, TASK_ROWS_CONF


@pytest.fixture(scope="module")
def examples(spark):
    """Build two unequal folds plus rows with a null fold, with ties, duplicates and missing values."""
    rng = np.random.default_rng(0)
    a, b, noise = rng.normal(size=(3, 1500))
    columns = {
        "key": np.arange(len(a)),
        "fold": rng.choice(["early", "late", None], len(a), p=[0.05, 0.9, 0.05]),
        "a": pa.array(np.where(noise > 1.5, np.nan, a), mask=noise < -1.5),
        "b": np.where(b > 1.5, np.inf, b.round(1)),
        "target": np.digitize(a + b + noise, [-0.5, 1]),
    }
    table = pa.table(columns)
    return spark.createDataFrame(pa.concat_tables([table, table[:300]])).checkpoint()


def forests(train_df):
    settings = BoostingSettings(iterations=3, depth=3)
    return fit_boosted_trees(
        train_df, ["a", "b"], "target", ["key"], "fold", settings
    ).forests


def refuse_rows(*_):
    raise AssertionError("one task was given all rows of a model")


def test_large_fit_uses_all_rows(spark):
    """A leaf with n rows, k in a class, has value (k - n/3) / (2n/9 + l2) * learning_rate."""
    num_rows = 700_000
    train_df = spark.range(num_rows).selectExpr(
        "id", "1.0 as x", "least(id % 7, 2) as target"
    )
    settings = BoostingSettings(iterations=1, depth=1)
    forest = fit_boosted_trees(
        train_df, ["x"], "target", ["id"], settings=settings
    ).forests[""]
    expected = (
        0.07
        * (np.array([1, 1, 5]) * num_rows / 7 - num_rows / 3)
        / (2 * num_rows / 9 + 6)
    )
    np.testing.assert_allclose(forest.leaves[0, :, 0], expected, rtol=1e-9)


@pytest.mark.parametrize("bins", [2, 32, 300])
def test_range_partitioned_thresholds_match_single_sort(examples, configure, bins):
    configure({SORT_ROWS_CONF: 500})
    features_df = examples.selectExpr(
        "int(fold <=> 'early') as number", "a as x0", "b as x1"
    )
    thresholds = patterns.exact_thresholds(features_df, 2, bins, features_df.count())
    for model_id, group_pdf in features_df.toPandas().groupby("number"):
        x = group_pdf[["x0", "x1"]].fillna(-np.inf).to_numpy().T
        np.testing.assert_array_equal(
            thresholds[model_id], trees.compute_quantile_bins(x, bins)[0]
        )


@pytest.mark.parametrize(
    ("most_patterns", "spread_models"), [(10_000, 0), (200, 1), (1, 2)]
)
def test_pattern_based_fit_matches_row_based_fit(
    examples, configure, monkeypatch, most_patterns, spread_models
):
    expected = forests(examples)
    original_across_tasks = block_boosting.BlockBooster.across_tasks
    partition_counts = []

    def spy_across_tasks(booster, blocks):
        partition_counts.append(blocks.getNumPartitions())
        return original_across_tasks(booster, blocks)

    configure(
        {TASK_ROWS_CONF: 300, SORT_ROWS_CONF: 500, FIT_PATTERNS_CONF: most_patterns}
    )
    monkeypatch.setattr(boosting, "_fit_rows", refuse_rows)
    monkeypatch.setattr(patterns, "_BLOCK_PATTERNS", 100)
    monkeypatch.setattr(block_boosting, "_TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(block_boosting.BlockBooster, "across_tasks", spy_across_tasks)
    actual = forests(examples)
    assert sorted(actual) == sorted(expected) == ["early", "late"]
    assert (
        len(partition_counts) == spread_models and max(partition_counts, default=2) > 1
    )
    for fold, forest in actual.items():
        np.testing.assert_array_equal(forest.features, expected[fold].features)
        np.testing.assert_array_equal(forest.thresholds, expected[fold].thresholds)
        np.testing.assert_allclose(
            forest.leaves, expected[fold].leaves, rtol=0, atol=1e-12
        )


def test_large_fit_is_independent_of_partitioning(examples, configure):
    configure({TASK_ROWS_CONF: 300})
    coalesced = forests(examples.coalesce(1))
    repartitioned = forests(examples.repartition(7))
    assert all(
        np.array_equal(coalesced[fold].leaves, repartitioned[fold].leaves)
        for fold in ("early", "late")
    )


@pytest.mark.parametrize(
    "name",
    [
        "forecast_calibration",
        "preseason_classification_report",
        "preseason_finish_forecast",
    ],
)
def test_forecasts_do_not_require_all_teams_in_one_task(
    spark, sample_data, configure, monkeypatch, name
):
    expected = records(discover_jobs()[name](spark, sample_data))
    configure({TASK_ROWS_CONF: 40})
    monkeypatch.setattr(boosting, "_binned_sample", refuse_rows)
    assert_same_rows(records(discover_jobs()[name](spark, sample_data)), expected)
