"""Hamming distance search over 64-bit fingerprints (Qin and Xiao, "Pigeonring", VLDB 2018).

The bits are split into a ring of `distance + 1` segments. If two fingerprints are within
`distance`, there is a start segment from which every chain of consecutive segments stays within its
proportional threshold: no differing bits in the first segment, at most one in the first two, at
most two in the first three, and so on.

The first two thresholds define the bucket key: matching fingerprints agree on one full segment and
half of the next. That gives a 24-bit key at distance 3, versus 16 bits from the pigeonhole
principle alone. Longer chains prune the candidates in each bucket, and the remaining pairs are
verified with the full Hamming distance.

Oversized buckets are split recursively by applying the same rule to the bits not yet in their key.
This bounds the work per fingerprint without missing any match.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import run_start_mask
from touchline.operators.skew import HotKeySalter, store_and_measure
from touchline.runtime import materialize

MAX_DISTANCE = 7


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return edges (`one`, `other`) that connect distinct, near-duplicate `fingerprint` values.

    Each task emits a spanning forest instead of all the pairs it finds within `distance`. The
    connected components are the same.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be from 0 to {MAX_DISTANCE} bits")
    chain_masks = _chain_masks(distance)

    def build_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_bucket(batches):
            buckets, starts, values = (column.to_numpy() for column in table.columns)
            unique_values, node_ids = np.unique(values, return_inverse=True)
            roots = np.arange(len(unique_values))
            pairs = _find_near_pairs(
                buckets, values.view(np.uint64), chain_masks[starts], distance
            )
            for left, right in pairs:
                roots = _union_components(roots, node_ids[left], node_ids[right])
            has_parent = unique_values[roots] != unique_values
            yield pa.record_batch(
                {
                    "one": unique_values[has_parent],
                    "other": unique_values[roots[has_parent]],
                }
            )

    # A bucket above this limit has a free bit for every segment, so splitting always makes progress.
    row_limit = max(max_bucket_rows, 2 ** (distance + 1))
    return (
        _assign_bounded_buckets(
            fingerprints_df.select("fingerprint"), distance, row_limit
        )
        .select("bucket", "start", "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(build_edges, "one long, other long")
    )


def _segments(fixed_mask: int, distance: int) -> list[np.ndarray]:
    """Split the bits outside `fixed_mask` into ring segments, each an array of single-bit masks."""
    free_bits = np.array(
        [1 << bit for bit in range(64) if not fixed_mask >> bit & 1], np.uint64
    )
    return np.array_split(free_bits.view(np.int64), distance + 1)


def _key_masks(fixed_mask: int, distance: int) -> list[tuple[int, int]]:
    """Return two (start, key mask) pairs per ring segment.

    Each key mask combines `fixed_mask`, the start segment and one half of the next segment.
    """
    ring = _segments(fixed_mask, distance)
    return [
        (start, fixed_mask | int(segment.sum()) | int(half.sum()))
        for start, segment in enumerate(ring)
        for half in np.array_split(ring[(start + 1) % len(ring)], 2)
    ]


def _chain_masks(distance: int) -> np.ndarray:
    """Return bit masks for the chains of 1, 2, ... segments from each start position on the ring."""
    masks = np.array([segment.sum() for segment in _segments(0, distance)]).view(
        np.uint64
    )
    return np.array(
        [np.bitwise_or.accumulate(np.roll(masks, -s)) for s in range(len(masks))]
    )


def _assign_bounded_buckets(
    fingerprints_df: DataFrame, distance: int, row_limit: int
) -> DataFrame:
    """Assign each fingerprint to all of its buckets, splitting any with more than `row_limit` rows.

    The masks depend only on `distance`, so their number does not grow with the data.
    """
    keys_sql = ", ".join(
        f"({start}, {mask}L)" for start, mask in set(_key_masks(0, distance))
    )
    df = fingerprints_df.selectExpr(
        f"inline(array({keys_sql})) AS (start, mask)", "fingerprint"
    )
    bucket = F.xxhash64("start", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    bounded_dfs = []
    while True:
        df = df.withColumn("bucket", bucket)
        sizes_df = df.groupBy("bucket", "mask").count()
        oversized_df, can_broadcast = store_and_measure(
            sizes_df.filter(F.col("count") > row_limit).drop("count")
        )
        (masks,) = oversized_df.agg(F.collect_set("mask")).first()
        if not masks:
            return reduce(DataFrame.unionByName, bounded_dfs, df)
        salter = HotKeySalter(df, oversized_df.columns)
        bounded_dfs.append(salter.look_up(df, oversized_df, can_broadcast, "anti"))
        extended_masks = [
            [extended for _, extended in _key_masks(mask, distance)] for mask in masks
        ]
        extensions_df = df.sparkSession.createDataFrame(
            pa.table({"mask": masks, "longer": extended_masks})
        )
        df = materialize(
            salter.look_up(df, oversized_df, can_broadcast, "semi")
            .join(F.broadcast(extensions_df), "mask")
            .select("start", F.explode("longer").alias("mask"), "fingerprint")
            .distinct()
        )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no bucket spans two batches."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        last_bucket_start = np.flatnonzero(
            run_start_mask(table["bucket"].to_numpy())
        ).max(initial=0)
        buffered = table[last_bucket_start:].to_batches()
        yield table[:last_bucket_start]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_near_pairs(
    buckets: np.ndarray, values: np.ndarray, chain_masks: np.ndarray, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of same-bucket rows within Hamming `distance`, by increasing row offset."""
    rows = np.arange(len(buckets))
    remaining_in_bucket = np.searchsorted(buckets, buckets, side="right") - rows - 1
    num_segments = distance + 1
    for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
        rows = rows[remaining_in_bucket[rows] >= offset]
        candidates = rows
        diff_bits = values[rows] ^ values[rows + offset]
        for length in range(2, num_segments):
            chain_distance = np.bitwise_count(
                diff_bits & chain_masks[candidates, length - 1]
            )
            is_viable = chain_distance <= length * distance // num_segments
            candidates = candidates[is_viable]
            diff_bits = diff_bits[is_viable]
        matches = candidates[np.bitwise_count(diff_bits) <= distance]
        yield matches, matches + offset


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given node pairs and return each node's root, the smallest node in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
