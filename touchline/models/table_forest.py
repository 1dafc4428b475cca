"""A random forest stored in a DataFrame, for forests too large for one JVM.

MLlib keeps all nodes in one process, and fully grown trees have about one node per training row.
Here Spark aggregates histograms to split the top levels of every tree until the rows of each
branch (subtree) fit in one task, then shuffles the rows by branch and grows the subtrees locally
(PLANET; Panda et al., VLDB 2009). Scoring routes rows to branches in the same way. Only the
top-level splits are collected to the driver.

Top-level nodes are numbered from 1 at the root; the children of node n are 2n and 2n + 1.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.models import regression_trees
from touchline.models.regression_trees import BINS, NODE_DTYPE
from touchline.models.trees import compute_quantile_bins
from touchline.runtime import materialize, get_shuffle_partitions, get_max_task_rows

# Rows are shuffled in packed blocks. A row's offset within its block must fit in two bytes.
_BLOCK_ROWS = 2**15
# Sample size for candidate thresholds, as in MLlib. The candidates are evaluated on all rows.
_THRESHOLD_ROWS = 10_000

_BRANCH_KEY = ["tree", "node"]
_PACKED_SCHEMA = "tree bigint, node bigint, data binary"
_VOTE_DTYPE = np.dtype([("place", "<u2"), ("value", "<f8")])

Batches = Iterator[pa.RecordBatch]


@dataclass
class TopLevelSplits:
    """Feature names, bin thresholds, and each tree's top-level (node, feature, bin) splits."""

    features: list[str]
    thresholds: list[list[float]]
    splits: list[list[Sequence[int]]]

    def binned(self, block: pa.Table) -> np.ndarray:
        columns = (block[name].to_numpy() for name in self.features)
        return np.array(list(map(np.searchsorted, self.thresholds, columns)), np.uint8)

    def branches(
        self, tree: int, binned: np.ndarray, rows: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Group row indices by the branch they reach. Splits must be listed parent first."""
        rows_by_node = {1: rows}
        for node, feature, split_bin in self.splits[tree]:
            rows = rows_by_node.pop(node)
            goes_right = binned[feature, rows] > split_bin
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                rows[~goes_right],
                rows[goes_right],
            )
        return {node: rows for node, rows in rows_by_node.items() if len(rows)}

    def samples(self, batches: Batches) -> Iterator[tuple]:
        """Yield bootstrap samples per block and branch as (tree, node, bins, weights, labels)."""
        for block in _iter_blocks(batches):
            binned = self.binned(block)
            row_hashes = block["_draw"].to_numpy()
            label = block["_label"].to_numpy()
            for tree in range(len(self.splits)):
                weight = regression_trees.bootstrap_weights(row_hashes, tree)
                for node, rows in self.branches(
                    tree, binned, np.flatnonzero(weight)
                ).items():
                    yield tree, node, binned.take(rows, axis=1), weight[rows], label[
                        rows
                    ]

    def record(self, **fields: str) -> np.dtype:
        """Return the structured dtype that packs a row's bins with the extra `fields`."""
        return np.dtype([("bins", "u1", (len(self.features),)), *fields.items()])


class TableForest(Transformer, MLReadable, MLWritable):
    """A pipeline stage that adds the mean prediction of its trees as the column `output`."""

    def __init__(self, tops: TopLevelSplits, branches: DataFrame, output: str):
        super().__init__()
        self.tops = tops
        self.branches = branches
        self.output = output

    def write(self) -> MLWriter:
        return _TableForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableForestReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tops = self.tops
        row_dtype = self.tops.record(place="<u2")

        def route_rows(batches: Batches) -> Batches:
            for block in _iter_blocks(batches):
                binned, first_row_id = tops.binned(block), block["_row"][0].as_py()
                for tree in range(len(tops.splits)):
                    rows_by_node = tops.branches(tree, binned, np.arange(len(block)))
                    data = [
                        _pack(row_dtype, binned.T[rows], rows)
                        for rows in rows_by_node.values()
                    ]
                    yield _make_batch(
                        tree=tree,
                        node=list(rows_by_node),
                        data=data,
                        block=first_row_id,
                    )

        def predict(batches: Batches) -> Batches:
            for batch in batches:
                block_ids, predictions = [], []
                for block_id, data in zip(batch["block"].to_pylist(), batch["data"]):
                    # A branch's nodes have a null `block`, so they sort before its input rows.
                    if block_id is None:
                        nodes = np.frombuffer(data.as_py(), NODE_DTYPE)
                        continue
                    rows = np.frombuffer(data.as_py(), row_dtype)
                    values = regression_trees.leaf_values(nodes, rows["bins"].T)
                    block_ids.append(block_id)
                    predictions.append(_pack(_VOTE_DTYPE, rows["place"], values))
                if predictions:
                    tree_ids = (
                        batch["tree"].filter(batch["block"].is_valid()).to_pylist()
                    )
                    yield _make_batch(block=block_ids, tree=tree_ids, data=predictions)

        def average_predictions(group: pa.Table) -> pa.Table:
            predictions = _unpack(_VOTE_DTYPE, group.sort_by("tree"))
            means = np.bincount(
                predictions["place"], predictions["value"]
            ) / np.bincount(predictions["place"])
            row_ids = group["block"][0].as_py() + np.arange(len(means))
            return pa.table({"_row": row_ids, "_mean": means})

        num_partitions = get_shuffle_partitions(dataset.sparkSession)
        indexed_df = materialize(
            dataset.withColumn("_row", F.monotonically_increasing_id())
        )
        predictions_df = (
            indexed_df.select("_row", *_cast_to_double(tops.features))
            .mapInArrow(route_rows, f"{_PACKED_SCHEMA}, block bigint")
            .join(F.broadcast(self.branches.select("tree").distinct()), "tree", "semi")
            .unionByName(self.branches, allowMissingColumns=True)
            .repartition(num_partitions, *_BRANCH_KEY)
            .sortWithinPartitions(*_BRANCH_KEY, "block")
            .mapInArrow(predict, "block bigint, tree bigint, data binary")
            .repartition(num_partitions, "block")
            .groupBy("block")
            .applyInArrow(average_predictions, "_row bigint, _mean double")
        )
        return (
            indexed_df.join(predictions_df, "_row")
            .drop("_row")
            .withColumnRenamed("_mean", self.output)
        )


def fit_table_forest(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    keys: Sequence[str],
    output: str,
    trees: int,
    depth: int,
    seed: int,
) -> TableForest:
    """Fit each tree on a bootstrap sample of all rows, considering every feature at each split.

    `keys` identify a row and determine its bootstrap weight, so the forest does not depend on
    partitioning. `train_df` is scanned once per top level; materialize it first if it is
    expensive to compute.
    """
    spark = train_df.sparkSession
    input_df = train_df.select(
        *_cast_to_double(features),
        F.col(label).cast("double").alias("_label"),
        F.xxhash64(*keys, F.lit(seed)).alias("_draw"),
    )
    sample = input_df.orderBy("_draw").limit(_THRESHOLD_ROWS).toArrow()
    thresholds, _ = compute_quantile_bins(
        np.array([sample[name].to_numpy() for name in features]), BINS
    )
    tops = TopLevelSplits(
        list(features), thresholds.tolist(), [[] for _ in range(trees)]
    )

    max_task_rows = get_max_task_rows(spark)
    pending_nodes = (
        {(tree, 1) for tree in range(trees)}
        if input_df.count() > max_task_rows
        else set()
    )
    leaves = {}
    while pending_nodes:
        best_splits = _split_nodes(input_df, tops, pending_nodes).collect()
        pending_nodes = set()
        for tree, node, feature, split_bin, has_gain, mean, *sizes in best_splits:
            if has_gain and node.bit_length() <= depth:
                tops.splits[tree].append((node, feature, split_bin))
                pending_nodes |= {
                    (tree, 2 * node + side)
                    for side in (0, 1)
                    if sizes[side] > max_task_rows
                }
            else:
                leaves[tree, node] = np.array([(0, 0, 0, mean)], NODE_DTYPE).tobytes()

    branches_df = _grow_branches(input_df, tops, set(leaves), depth)
    if leaves:
        leaf_rows = [(*branch_key, leaf) for branch_key, leaf in leaves.items()]
        branches_df = branches_df.union(
            spark.createDataFrame(leaf_rows, _PACKED_SCHEMA)
        )
    return TableForest(tops, materialize(branches_df), output)


def _split_nodes(
    df: DataFrame, tops: TopLevelSplits, pending_nodes: set[tuple[int, int]]
) -> DataFrame:
    """Return each pending node's best split, its mean label and the weight of each child."""

    def build_partial_histograms(batches: Batches) -> Batches:
        totals = {}
        for tree, node, *sample in tops.samples(batches):
            if (tree, node) in pending_nodes:
                histograms = np.array(list(regression_trees.histograms(*sample)))
                totals[tree, node] = totals.get((tree, node), 0) + histograms
        for (tree, node), total in totals.items():
            yield _make_batch(tree=tree, node=node, data=[total.tobytes()])

    def select_split(group: pa.Table) -> pa.Table:
        total = _unpack(float, group).reshape(len(group), -1, 2, BINS, 1).sum(axis=0)
        feature, split_bin, has_gain = (
            best.item() for best in regression_trees.find_best_splits(total)
        )
        weights, sums = total[feature]
        split = {"feature": feature, "border": split_bin, "helps": has_gain}
        split["mean"] = sums.sum() / weights.sum()
        split["left"], split["right"] = (
            weights[: split_bin + 1].sum(),
            weights[split_bin + 1 :].sum(),
        )
        return pa.Table.from_pylist(
            [{key: group[key][0].as_py() for key in _BRANCH_KEY} | split]
        )

    schema = """
        tree bigint, node bigint, feature bigint, border bigint, helps boolean,
        mean double, left double, right double"""
    return (
        df.mapInArrow(build_partial_histograms, _PACKED_SCHEMA)
        .groupBy(*_BRANCH_KEY)
        .applyInArrow(select_split, schema)
    )


def _grow_branches(
    df: DataFrame, tops: TopLevelSplits, leaves: set[tuple[int, int]], depth: int
) -> DataFrame:
    """Grow each branch below the top-level splits, except `leaves`, and return its packed nodes."""
    row_dtype = tops.record(weight="u1", label="<f8")

    def route_rows(batches: Batches) -> Batches:
        for tree, node, binned, weight, label in tops.samples(batches):
            if (tree, node) not in leaves:
                yield _make_batch(
                    tree=tree,
                    node=node,
                    data=[_pack(row_dtype, binned.T, weight, label)],
                )

    def grow_branch(group: pa.Table) -> pa.Table:
        tree, node = (group[key][0].as_py() for key in _BRANCH_KEY)
        sample = _unpack(row_dtype, group)
        remaining_depth = depth + 1 - node.bit_length()
        nodes = regression_trees.grow_tree(
            sample["bins"].T, sample["weight"], sample["label"], remaining_depth
        )
        return pa.table(_make_batch(tree=tree, node=node, data=[nodes.tobytes()]))

    # Branches are small in bytes but CPU-intensive, so partitions must not be coalesced by size.
    partitioned_df = df.mapInArrow(route_rows, _PACKED_SCHEMA).repartition(
        get_shuffle_partitions(df.sparkSession), *_BRANCH_KEY
    )
    return partitioned_df.groupBy(*_BRANCH_KEY).applyInArrow(
        grow_branch, _PACKED_SCHEMA
    )


def _cast_to_double(features: Sequence[str]) -> list[Column]:
    return [F.col(name).cast("double").alias(name) for name in features]


def _iter_blocks(batches: Batches) -> Iterator[pa.Table]:
    """Yield a partition's rows in order, in blocks of up to `_BLOCK_ROWS`."""
    buffer = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while len(table) >= _BLOCK_ROWS:
            yield table[:_BLOCK_ROWS]
            table = table[_BLOCK_ROWS:]
        buffer = table.to_batches() if len(table) else []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _make_batch(**columns: list | int) -> pa.RecordBatch:
    """Build a batch with one row per item of `data`, repeating scalar values on every row."""
    num_rows = len(columns["data"])
    return pa.RecordBatch.from_pydict(
        {
            name: value if isinstance(value, list) else [value] * num_rows
            for name, value in columns.items()
        }
    )


def _pack(dtype: np.dtype, *fields: np.ndarray) -> bytes:
    packed = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields):
        packed[name] = values
    return packed.tobytes()


def _unpack(dtype: np.dtype | type, group: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(group["data"].to_pylist()), dtype)


class _TableForestWriter(MLWriter):
    def __init__(self, forest: TableForest):
        super().__init__()
        self.forest = forest

    def saveImpl(self, path: str) -> None:
        metadata = {"tops": asdict(self.forest.tops), "output": self.forest.output}
        DefaultParamsWriter.saveMetadata(self.forest, path, self.sparkSession, metadata)
        self.forest.branches.write.parquet(f"{path}/branches")


class _TableForestReader(MLReader):
    def load(self, path: str) -> TableForest:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        branches_df = self.sparkSession.read.schema(_PACKED_SCHEMA).parquet(
            f"{path}/branches"
        )
        return TableForest(
            TopLevelSplits(**metadata["tops"]), branches_df, metadata["output"]
        )
