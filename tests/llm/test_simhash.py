"""Tests for SimHash near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.helpers import read_input, records
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    generate_text,
    split_words,
    table,
    with_conflicting_columns,
)
from touchline.llm import jobs, pigeonring
from touchline.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from touchline.runtime import BROADCAST_BYTES_CONF, CHUNK_ROWS_CONF


def reference_simhash(text):
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = dict(zip(nodes, nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def find_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_duplicate_clusters(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = find_connected_components(
        fingerprints, find_near_pairs(set(fingerprints), 3)
    )
    id_root_pairs = sorted(
        (doc_id, roots[x])
        for (doc_id, _), x in zip(rows, fingerprints)
        if doc_id is not None
    )
    min_id_by_root = {root: doc_id for doc_id, root in reversed(id_root_pairs)}
    return [
        (doc_id, x, min_id_by_root.get(roots[x]))
        for (doc_id, _), x in zip(rows, fingerprints)
    ]


@pytest.fixture(scope="module")
def copied_rows():
    """Return edge-case rows, many exact duplicates and a chain of successive one-word edits."""
    rng = random.Random(5)
    words = split_words(generate_text("chain", 500))
    rows = make_edge_case_rows() + [
        (3000 + i, generate_text("copy", 40).upper()) for i in range(40)
    ]
    for doc_id in rng.sample(range(1000, 2000), 50):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows + [
        (2999, generate_text("copy", 40)),
        (None, generate_text("alone", 40)),
    ]


@pytest.mark.parametrize(
    "distance, bucket_rows", [(3, 4096), (3, 40), (1, 4), (5, 4096), (0, 9)]
)
def test_edges_yield_same_components_as_brute_force(spark, distance, bucket_rows):
    rng, fingerprints = random.Random(distance), set()
    for bits, count in [(range(64), 2)] * 300 + [
        (range(0, 64, 5), 150),
        (range(14), 150),
    ]:
        base_fingerprint = rng.getrandbits(64)
        for i in range(count):
            flipped_bits = rng.sample(bits, rng.randint(1, distance + 2) if i else 0)
            fingerprints.add(
                (base_fingerprint ^ sum(1 << bit for bit in flipped_bits)) - 2**63
            )
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": list(fingerprints)})
    )
    edges = pigeonring.find_near_duplicate_edges(
        fingerprints_df, distance, bucket_rows
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_pair_pruned_by_chain_threshold_is_found_from_another_segment():
    """The two fingerprints have per-segment Hamming distances of 0, 1, 2 and 0."""
    fingerprints = np.array([0, 1 << 16 | 3 << 32], np.uint64)

    def is_found(start_segment):
        chain_masks = pigeonring._chain_masks(3)[[start_segment, start_segment]]
        return any(
            len(left)
            for left, _ in pigeonring._find_near_pairs(
                np.zeros(2), fingerprints, chain_masks, 3
            )
        )

    assert (is_found(0), is_found(3)) == (False, True)


def test_buckets_are_not_split_across_batches():
    batches = [
        pa.record_batch({"bucket": bucket_ids})
        for bucket_ids in ([1, 2], [2, 2], [2, 3, 4], [4])
    ]
    rebatched = [
        batch["bucket"].to_pylist() for batch in pigeonring._rebatch_by_bucket(batches)
    ]
    assert list(filter(None, rebatched)) == [[1], [2, 2, 2, 2, 3], [4, 4]]


def test_clusters_match_reference_for_edge_cases_duplicates_and_edit_chain(
    spark, copied_rows
):
    docs = with_conflicting_columns(
        table(spark, copied_rows), "fingerprint", "component_id"
    )
    actual = Counter(
        (r[0], r[1] % 2**64, r[2]) for r in cluster_near_duplicates(docs).collect()
    )
    assert actual == Counter(reference_duplicate_clusters(copied_rows))


def test_keeps_one_row_per_cluster_with_broadcast_disabled(cramped_spark, copied_rows):
    deduped_rows = records(
        drop_near_duplicates(
            with_conflicting_columns(table(cramped_spark, copied_rows))
        )
    )
    assert_conflicting_columns_preserved(deduped_rows)
    representative_ids = {
        component_id for _, _, component_id in reference_duplicate_clusters(copied_rows)
    }
    # Id 7 is expected twice because it has two unrelated texts.
    assert Counter(row["doc_id"] for row in deduped_rows) == Counter(
        [*representative_ids, 7]
    )


def test_identical_rows_do_not_skew_cluster_join(spark, configure):
    configure(
        {
            CHUNK_ROWS_CONF: 100,
            BROADCAST_BYTES_CONF: -1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    configure({"spark.sql.adaptive.enabled": False})
    duplicates_df = spark.range(6000, numPartitions=32).selectExpr(
        "5L AS doc_id", "'a b c d' AS text"
    )
    clusters_df = cluster_near_duplicates(duplicates_df)
    partition_counts = (
        clusters_df.groupBy(F.spark_partition_id(), "component_id").count().collect()
    )
    partition_sizes = [row["count"] for row in partition_counts]
    assert {row.component_id for row in partition_counts} == {5}
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 2000
    assert drop_near_duplicates(duplicates_df).collect() == [(5, "a b c d")]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).count() == 0


def test_simhash_job_matches_reference(spark, tiny_data):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_input(tiny_data, "documents")]
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_duplicate_clusters(rows)
    ]
    assert sorted(jobs.simhash_classes(spark, tiny_data).collect()) == sorted(expected)
