"""Test the DataFrame-backed random forest."""

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from touchline.models import rank, regression_trees, table_forest
from touchline.models.table_forest import TableForest, fit_table_forest
from touchline.runtime import TASK_ROWS_CONF, heap_bytes


@pytest.fixture(scope="module")
def slopes(spark):
    """Return rows whose rank is a noisy linear function of two features.

    A third of the rows have identical feature values.
    """
    a, b, noise = np.random.default_rng(0).normal(size=(3, 1500))
    a[:500] = b[:500] = 9
    columns = {
        "a": a,
        "b": b,
        "rank_home": np.rint(10 + 3 * a - 2 * b + noise).astype(int),
    }
    return spark.createDataFrame(
        pd.DataFrame(columns).reset_index(names="key")
    ).checkpoint()


def reference_tree_predictions(binned, weights, labels, depth):
    """Return each training row's leaf value, using an exhaustive split search at every node."""

    def sse(mask):
        mean = np.average(labels[mask], weights=weights[mask])
        return weights[mask] @ (labels[mask] - mean) ** 2

    best_split, best_sse = None, sse(slice(None))
    for right in (
        feature > threshold for feature in binned for threshold in range(32) if depth
    ):
        if 0 < right.sum() < len(right) and sse(right) + sse(~right) < best_sse - 1e-9:
            best_split = right
            best_sse = sse(right) + sse(~right)
    preds = np.full(len(labels), np.average(labels, weights=weights))
    for mask in () if best_split is None else (best_split, ~best_split):
        preds[mask] = reference_tree_predictions(
            binned[:, mask], weights[mask], labels[mask], depth - 1
        )
    return preds


@pytest.mark.parametrize("depth", [0, 3, 30])
def test_tree_matches_exhaustive_split_search(depth):
    rng = np.random.default_rng(depth)
    binned = rng.integers(0, 6, (3, 200)).astype(np.uint8)
    sample = binned, rng.integers(1, 4, 200), rng.integers(1, 21, 200).astype(float)
    preds = regression_trees.leaf_values(
        regression_trees.grow_tree(*sample, depth), binned
    )
    np.testing.assert_allclose(preds, reference_tree_predictions(*sample, depth))


def test_trees_draw_independent_bootstrap_samples():
    row_seeds = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    weights = np.array(
        [regression_trees.bootstrap_weights(row_seeds, tree) for tree in range(3)]
    )
    np.testing.assert_allclose(weights.mean(axis=1), 1, atol=0.02)
    np.testing.assert_allclose(np.cov(weights), np.eye(3), atol=0.03)


def test_blocks_preserve_all_rows_in_order(monkeypatch):
    monkeypatch.setattr(table_forest, "_BLOCK_ROWS", 4)
    batches = pa.table({"row": range(19)}).to_batches(6)
    blocks = [block["row"].to_pylist() for block in table_forest._iter_blocks(batches)]
    assert list(map(len, blocks)) == [4, 4, 4, 4, 3] and sum(blocks, []) == list(
        range(19)
    )


def test_distributed_training_matches_single_task_training(slopes, configure):
    def fit_predict(df):
        forest = fit_table_forest(
            df, ["a", "b"], "rank_home", ["key"], "value", 4, 7, 40
        )
        return forest, dict(forest.transform(df).select("key", "value").collect())

    single_task_forest, expected = fit_predict(slopes)
    configure({TASK_ROWS_CONF: 400})
    distributed_forest, actual = fit_predict(slopes.repartition(3))
    assert (
        single_task_forest.branches.count() == 4
        and distributed_forest.branches.count() >= 16
    )
    assert len(actual) == 1500 and actual == expected


def test_large_forest_falls_back_to_table_forest(slopes, monkeypatch):
    monkeypatch.setattr(rank, "heap_bytes", lambda _: 2**20)
    model = rank.fit_rank_regressor(slopes.where("key % 3 > 0"), ["a", "b"], ["key"])
    assert isinstance(model.stages[-1], TableForest)
    scored = rank.predict_rank(model, slopes.where("key % 3 = 0")).toPandas()
    assert (
        len(scored) == 500
        and (scored.predicted_rank - scored.rank_home).abs().mean() < 1.2
    )


def test_heap_check_accounts_for_concurrent_tasks(spark, monkeypatch):
    monkeypatch.setattr(rank, "heap_bytes", lambda _: 2**30)
    assert rank._fits_mllib(spark, 1_000, rank.ForestSettings())
    assert not rank._fits_mllib(spark, 5_000, rank.ForestSettings())


def test_heap_size_is_capped_by_executor_memory(spark):
    cluster_session = Mock(_jvm=spark._jvm)
    cluster_session._jsc.sc.return_value = Mock(
        isLocal=lambda: False, executorMemory=lambda: 512
    )
    assert heap_bytes(cluster_session) == 512 * 2**20 < heap_bytes(spark)
