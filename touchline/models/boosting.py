"""Multiclass gradient-boosted trees, with multiple models trained in parallel.

MLlib's boosting is binary only, has no L2 penalty, and runs a Spark job for every level of every
tree: about 65,000 jobs for a backtest of six models with 600 trees. Here each small model is
trained in a single task, which fits every tree to the residuals of the ensemble so far. Larger
tables are first aggregated into bin pattern counts (see `patterns`), which are distributed across
tasks if they are still too large for one. Every strategy trains on all rows and produces the same
trees, up to floating-point rounding.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from touchline.models.block_boosting import Block, BlockBooster, Tree
from touchline.models.patterns import (
    count_patterns,
    exact_thresholds,
    pack_blocks,
    unpack_block,
)
from touchline.models.trees import (
    find_best_split,
    compute_leaf_indices,
    compute_leaf_values,
    compute_quantile_bins,
    softmax,
)
from touchline.runtime import get_max_fit_patterns, materialize, get_max_task_rows

# Combined size limit for the models of one fit, which are collected and broadcast together.
_MAX_MODEL_BYTES = 256 * 2**20


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    `iterations` is the number of trees, `l2` the penalty on leaf values, and `bins` the number of
    bins per feature used to find splits. By default a model trains on all of its labelled rows.
    For quick experiments, set `max_rows` to train in a single task on a sample determined by
    `seed`.
    """

    iterations: int = 600
    depth: int = 6
    learning_rate: float = 0.07
    l2: float = 6.0
    seed: int = 42
    bins: int = 32
    max_rows: int = sys.maxsize

    def __post_init__(self):
        if min(self.iterations, self.depth, self.l2, self.max_rows, self.bins - 1) <= 0:
            raise ValueError(
                "iterations, depth, l2 and max_rows must be positive, bins at least 2"
            )


class Forest(NamedTuple):
    """One ensemble: splits of shape (trees, depth) and leaves of shape (trees, classes, leaves)."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray


@dataclass(frozen=True)
class BoostedModels:
    """One fitted model per value of the `by` column, or a single model if `by` is None."""

    forests: dict[str, Forest]
    features: Sequence[str]
    by: str | None

    def transform(self, df: DataFrame, name: str = "probabilities") -> DataFrame:
        """Add an array column of class probabilities, null for groups with no training rows."""
        forest_tuples = {
            model_key: tuple(forest) for model_key, forest in self.forests.items()
        }
        broadcast_forests = df.sparkSession.sparkContext.broadcast(forest_tuples)

        @F.pandas_udf("array<double>")
        def predict_proba(batch: pd.DataFrame) -> pd.Series:
            probs_by_row = {}
            for model_key, group in batch.groupby("model"):
                if model_key in broadcast_forests.value:
                    x, scores = _to_feature_matrix(group), 0.0
                    for *splits, leaf_values in zip(
                        *broadcast_forests.value[model_key]
                    ):
                        scores += leaf_values.take(
                            compute_leaf_indices(x, *splits), axis=1
                        )
                    probs_by_row.update(zip(group.index, softmax(scores).T))
            return pd.Series(
                [probs_by_row.get(idx) for idx in batch.index], dtype=object
            )

        return df.withColumn(
            name, predict_proba(F.struct(*_input_columns(self.features, self.by)))
        )


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    keys: Sequence[str],
    by: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    num_classes: int = 3,
) -> BoostedModels:
    """Fit one model per value of `by`. Null features are treated as negative infinity.

    `keys` identify a row and determine its sampling order, so results do not depend on
    partitioning. `train_df` is scanned up to three times; persist it first if it is expensive.
    """
    input_df = train_df.select(
        *_input_columns(features, by),
        *(
            (F.col(label) == class_id).alias(f"y{class_id}")
            for class_id in range(num_classes)
        ),
        F.shiftrightunsigned(F.xxhash64(F.lit(settings.seed), *keys), 1).alias("draw"),
    )
    max_models = _MAX_MODEL_BYTES // (
        8 * settings.iterations * num_classes * 2**settings.depth
    )
    sizes = dict(input_df.groupBy("model").count().take(max_models + 1))
    if len(sizes) > max_models:
        raise ValueError(
            f"at most {max_models} models with these settings can be fitted at once"
        )
    if not sizes:
        return BoostedModels({}, features, by)

    model_keys = list(sizes)
    row_counts = list(sizes.values())
    model_id = (F.array_position(F.lit(model_keys), F.col("model")) - 1).cast("int")
    indexed_df = (
        input_df.where(F.isnotnull("model"))
        .withColumn("number", model_id)
        .drop("model")
    )
    max_size = max(
        (size for model_key, size in sizes.items() if model_key is not None), default=0
    )
    use_patterns = (
        get_max_task_rows(train_df.sparkSession) < max_size <= settings.max_rows
    )
    forests = (_fit_from_patterns if use_patterns else _fit_rows)(
        indexed_df, row_counts, settings
    )
    return BoostedModels(
        {model_keys[i]: forest for i, forest in forests.items()}, features, by
    )


def _fit_rows(
    rows: DataFrame, sizes: Sequence[int], settings: BoostingSettings
) -> dict[int, Forest]:
    """Fit small or sampled models directly on their rows, with one task per model."""
    # Sampling keeps the lowest `draw` hashes. Filter out rows that can't qualify before shuffling.
    oversample_size = settings.max_rows + 10 * settings.max_rows**0.5 + 20
    hash_cutoff = F.lit([2**63 * oversample_size / size for size in sizes])[
        F.col("number")
    ]

    # Spark would keep a whole table in memory; batches are freed once their rows are binned.
    def fit(_model_id: int, batches: Iterator[pa.RecordBatch]) -> Forest:
        sample = _binned_sample(pa.Table.from_batches(batches), settings)
        return _boost(*sample, settings)

    return _fit_per_model(
        rows.where(F.col("draw") <= hash_cutoff), len(sizes), fit, settings
    )


def _fit_from_patterns(
    rows: DataFrame, sizes: Sequence[int], settings: BoostingSettings
) -> dict[int, Forest]:
    """Fit models of any size on bin pattern counts aggregated from all their rows."""
    spark = rows.sparkSession
    thresholds = exact_thresholds(rows, len(sizes), settings.bins, sum(sizes))
    patterns_df = materialize(count_patterns(rows, thresholds, sum(sizes)))
    pattern_counts = dict(patterns_df.groupBy("number").count().collect())
    packed_df = pack_blocks(patterns_df, pattern_counts)
    booster = BlockBooster(
        settings.iterations,
        settings.depth,
        settings.learning_rate,
        settings.l2,
        settings.bins,
    )

    def to_block(row: Row | dict) -> Block:
        return Block(*unpack_block(row["binned"], row["counts"], thresholds))

    def to_forest(model_id: int, trees: Sequence[Tree]) -> Forest:
        features, split_bins, leaf_values = map(np.array, zip(*trees))
        return Forest(features, thresholds[model_id, features, split_bins], leaf_values)

    def fit(model_id: int, batches: Iterator[pa.RecordBatch]) -> Forest:
        blocks = {
            row["block"]: to_block(row)
            for batch in batches
            for row in batch.to_pylist()
        }
        return to_forest(
            model_id,
            booster.in_task([blocks.pop(block_id) for block_id in sorted(blocks)]),
        )

    distributed_ids = [
        model_id
        for model_id, count in pattern_counts.items()
        if count > get_max_fit_patterns(spark)
    ]
    forests = _fit_per_model(
        packed_df.where(~F.col("number").isin(distributed_ids)),
        len(sizes),
        fit,
        settings,
    )
    for model_id in distributed_ids:
        blocks_df = pack_blocks(
            patterns_df.where(F.col("number") == model_id),
            {model_id: pattern_counts[model_id]},
        )
        partitioned_df = blocks_df.repartitionById(
            math.ceil(pattern_counts[model_id] / get_max_task_rows(spark)), "block"
        )
        blocks_rdd = partitioned_df.sortWithinPartitions("block").rdd.map(to_block)
        forests[model_id] = to_forest(model_id, booster.across_tasks(blocks_rdd))
    return forests


def _fit_per_model(
    rows: DataFrame,
    num_models: int,
    fit_fn: Callable[[int, Iterator[pa.RecordBatch]], Forest],
    settings: BoostingSettings,
) -> dict[int, Forest]:
    """Group rows by model ID (`number`) and run `fit_fn` on the groups in parallel."""

    def fit_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        forest = fit_fn(key[0].as_py(), batches)
        arrays = {name: [array.ravel()] for name, array in forest._asdict().items()}
        yield pa.RecordBatch.from_pydict({"number": pa.array(key), **arrays})

    # Groups are small but compute-heavy, so each gets a partition that is never coalesced by size.
    grouped = rows.repartitionById(num_models, "number").groupBy("number")
    schema = "number int, features array<bigint>, thresholds array<double>, leaves array<double>"
    split_shape = (settings.iterations, settings.depth)
    shapes = (split_shape, split_shape, (settings.iterations, -1, 2**settings.depth))
    return {
        model_id: Forest(*map(np.reshape, arrays, shapes))
        for model_id, *arrays in grouped.applyInArrow(fit_group, schema)
        .toArrow()
        .to_pandas()
        .to_numpy()
    }


def _binned_sample(
    examples: pa.Table, settings: BoostingSettings
) -> tuple[np.ndarray, ...]:
    """Return the thresholds, binned features and one-hot labels of a model's sample.

    Only one feature at a time is materialized as floats.
    """
    sample_idx = np.argsort(examples["draw"].to_numpy())[: settings.max_rows]
    thresholds, binned, labels = [], [], []
    for name in examples.column_names:
        if name.startswith("x"):
            values = np.fmax(examples[name].to_numpy()[sample_idx], -np.inf)
            (bin_edges,), (bin_idx,) = compute_quantile_bins(
                values[None], settings.bins
            )
            thresholds.append(bin_edges)
            binned.append(bin_idx.astype(np.min_scalar_type(settings.bins)))
        elif name.startswith("y"):
            labels.append(examples[name].to_numpy()[sample_idx])
    return np.array(thresholds), np.array(binned), np.array(labels, np.float32)


def _boost(
    thresholds: np.ndarray,
    binned: np.ndarray,
    truth: np.ndarray,
    settings: BoostingSettings,
) -> Forest:
    scores, trees = np.zeros(truth.shape), []
    for _ in range(settings.iterations):
        probs = softmax(scores)
        leaf_idx = np.zeros(binned.shape[1], np.intp)
        splits = []
        residuals = truth - probs
        for _ in range(settings.depth):
            feature, split_bin = find_best_split(
                binned, settings.bins, leaf_idx, residuals, settings.l2
            )
            leaf_idx += leaf_idx + (binned[feature] > split_bin)
            splits.append((feature, thresholds[feature, split_bin]))
        step = compute_leaf_values(
            leaf_idx, truth, probs, 2**settings.depth, settings.l2
        )
        leaf_values = settings.learning_rate * step
        scores += leaf_values.take(leaf_idx, axis=1)
        trees.append((*zip(*splits), leaf_values))
    return Forest(*map(np.array, zip(*trees)))


def _input_columns(features: Sequence[str], by: str | None) -> list[Column]:
    model_key = F.col(by).cast("string") if by else F.lit("")
    feature_cols = (
        F.col(name).cast("double").alias(f"x{i}") for i, name in enumerate(features)
    )
    return [model_key.alias("model"), *feature_cols]


def _to_feature_matrix(rows: pd.DataFrame) -> np.ndarray:
    """Return a (features, rows) matrix with missing values replaced by negative infinity."""
    return np.fmax(rows.filter(regex=r"^x\d").to_numpy().T, -np.inf, order="C")
