"""Aggregate a training table of any size into distinct bin patterns for boosted trees.

Tree splits depend only on a feature's bin. Rows with the same bins for all features (a pattern)
always reach the same leaf, so per-class counts can replace them without loss of information.

Input columns are the model ID `number`, features `x0`, `x1`, ... and one-hot labels `y0`, `y1`, ...
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.ordering import repartition_for_sort
from touchline.runtime import materialize, get_sort_partition_rows

# Patterns per block, sized so that a block's arrays fit in a CPU core's cache.
_BLOCK_PATTERNS = 16_384


def exact_thresholds(
    df: DataFrame, num_models: int, num_bins: int, size: int
) -> np.ndarray:
    """Compute the same thresholds as `compute_quantile_bins` for each model and feature.

    `size` is the total row count. Distinct values are counted and ranked within range partitions,
    so no task has to hold an entire feature.
    """
    feature_cols = _columns_with_prefix(df, "x")
    neg_inf = F.lit(-math.inf)
    values = F.array(
        *(F.coalesce(F.nanvl(name, neg_inf), neg_inf) for name in feature_cols)
    )
    keys = ["number", "feature"]
    max_rows = size * len(feature_cols)
    value_counts_df = materialize(
        df.select("number", F.posexplode(values).alias("feature", "value"))
        .groupBy(*keys, "value")
        .count()
        .repartitionByRange(
            math.ceil(max_rows / get_sort_partition_rows(df.sparkSession)),
            *keys,
            "value",
        )
        .withColumn("part", F.spark_partition_id())
    )
    feature_window = Window.partitionBy(*keys)
    partition_counts_df = value_counts_df.groupBy(*keys, "part").agg(
        F.sum("count").alias("held")
    )
    offset = F.sum("held").over(feature_window.orderBy("part")) - F.col("held")
    offsets_df = partition_counts_df.withColumns(
        {"before": offset, "total": F.sum("held").over(feature_window)}
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "part").orderBy("value")
    )

    def count_thresholds_below(rank_expr: str) -> str:
        return f"(({rank_expr}) * {num_bins - 1} + total - 1) div total"

    spans_df = (
        repartition_for_sort(value_counts_df, [*keys, "part"], max_rows)
        .join(F.broadcast(offsets_df), [*keys, "part"])
        .withColumn("reached", F.col("before") + running_count)
        .withColumn("start", F.expr(count_thresholds_below("reached - count")))
        .withColumn("stop", F.expr(count_thresholds_below("reached")))
        .filter("start < stop")
    )
    thresholds = np.zeros((num_models, len(feature_cols), num_bins - 1))
    for span in spans_df.collect():
        thresholds[span.number, span.feature, span.start : span.stop] = span.value
    return thresholds


def count_patterns(df: DataFrame, thresholds: np.ndarray, size: int) -> DataFrame:
    """Count the rows of each class per model and `pattern` (the bin indices packed as bytes)."""
    feature_cols = _columns_with_prefix(df, "x")
    label_cols = _columns_with_prefix(df, "y")
    keys = ["number", "pattern"]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(batch)
            model_ids = table["number"].to_numpy()
            x = np.fmax([table[name].to_numpy() for name in feature_cols], -np.inf)
            binned = np.empty(x.T.shape, _bin_dtype(thresholds))
            for model_id in np.unique(model_ids):
                mask = model_ids == model_id
                binned[mask] = np.transpose(
                    [*map(np.searchsorted, thresholds[model_id], x[:, mask])]
                )
            binary_type = pa.binary(binned.strides[0])
            buffers = [None, pa.py_buffer(binned)]
            pattern = pa.Array.from_buffers(binary_type, len(binned), buffers).cast(
                pa.binary()
            )
            grouped = table.append_column("pattern", pattern).group_by(
                keys, use_threads=False
            )
            sums = grouped.aggregate([(name, "sum") for name in label_cols])
            counts = {
                name: sums[f"{name}_sum"].cast(pa.int64()).fill_null(0)
                for name in label_cols
            }
            yield from pa.table(
                {name: sums[name] for name in keys} | counts
            ).to_batches()

    schema = ", ".join(
        ["number int, pattern binary", *(f"{name} bigint" for name in label_cols)]
    )
    partial_counts_df = df.select("number", *feature_cols, *label_cols).mapInArrow(
        aggregate_batches, schema
    )
    totals = (F.sum(name).alias(name) for name in label_cols)
    return (
        repartition_for_sort(partial_counts_df, keys, size).groupBy(*keys).agg(*totals)
    )


def pack_blocks(patterns_df: DataFrame, pattern_counts: Mapping[int, int]) -> DataFrame:
    """Pack patterns into blocks whose contents do not depend on the input partitioning.

    `pattern_counts` maps each model ID to its number of patterns.
    """
    label_cols = _columns_with_prefix(patterns_df, "y")
    keys = ["number", "block"]
    block_counts = [
        math.ceil(pattern_counts.get(i, 0) / _BLOCK_PATTERNS)
        for i in range(max(pattern_counts) + 1)
    ]

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("pattern")
        counts = np.array([block[name].to_numpy() for name in label_cols], np.int64)
        arrays = {
            "binned": [b"".join(block["pattern"].to_numpy())],
            "counts": [counts.tobytes()],
        }
        return pa.table({name: block[name][:1] for name in keys} | arrays)

    block_id = F.pmod(F.xxhash64("pattern"), F.lit(block_counts)[F.col("number")]).cast(
        "int"
    )
    partitioned_df = repartition_for_sort(
        patterns_df.withColumn("block", block_id), keys, sum(pattern_counts.values())
    )
    schema = "number int, block int, binned binary, counts binary"
    return partitioned_df.groupBy(*keys).applyInArrow(pack_block, schema)


def unpack_block(
    binned: bytes, counts: bytes, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Deserialize a block into bin indices and class counts, with one column per pattern."""
    bin_idx = np.frombuffer(binned, _bin_dtype(thresholds)).reshape(
        -1, thresholds.shape[-2]
    )
    class_counts = np.frombuffer(counts, np.int64).reshape(-1, len(bin_idx))
    return bin_idx.T.copy(), class_counts.astype(np.min_scalar_type(class_counts.max()))


def _bin_dtype(thresholds: np.ndarray) -> np.dtype:
    return np.min_scalar_type(thresholds.shape[-1])


def _columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    return [name for name in df.columns if name.startswith(prefix)]
