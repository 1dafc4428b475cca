"""Tests for sharding against the optimal contiguous partition found by dynamic programming."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import read_input, records
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)
from touchline.llm import jobs, sharding
from touchline.llm.sharding import assign_shards


def smallest_capacity(sizes, num_shards):
    prefix_sums = np.cumsum([0, *sizes])
    min_capacities = prefix_sums
    for _ in range(num_shards - 1):
        min_capacities = np.array(
            [
                np.maximum(min_capacities, end - prefix_sums)[prefix_sums <= end].min()
                for end in prefix_sums
            ]
        )
    return min_capacities[-1]


def shard_sizes(rows, size_fn):
    """Assert that each shard's slots are contiguous from zero and return the shard sizes."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in shard_rows) == [*range(len(shard_rows))]
        for shard_rows in rows_by_shard.values()
    )
    return [
        sum(map(size_fn, rows_by_shard[shard])) for shard in range(len(rows_by_shard))
    ]


@given(st.lists(st.integers(1, 9) | st.integers(1, 500), min_size=1), st.integers(1, 8))
def test_shard_boundaries_are_optimal(sizes, num_shards):
    span_index = sharding._SpanIndex(
        [sharding._Span(i, i, 1, size) for i, size in enumerate(sizes)]
    )
    boundaries = [0, *span_index.cuts(num_shards), sum(sizes)]
    assert len(boundaries) <= num_shards + 1 and all(
        map(span_index.is_edge, boundaries)
    )
    assert (
        0
        < min(np.diff(boundaries))
        <= max(np.diff(boundaries))
        == smallest_capacity(sizes, num_shards)
    )


@pytest.mark.parametrize("copies", [0, 300])
def test_coarse_span_index_still_yields_optimal_shards(spark, configure, copies):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(copies)
    doc_ids = [
        -(2**63),
        2**63 - 1,
        *range(-150, 150),
        *(rng.getrandbits(62) for _ in range(300)),
    ]
    docs = [
        (doc_id, "x" * int(300 ** rng.random())) for doc_id in doc_ids + [77] * copies
    ]
    sharded_df = assign_shards(
        table(spark, docs), 5, F.col("doc_id"), F.length("text"), span_parts=16
    )
    rows = sorted(records(sharded_df), key=lambda row: (row["shard"], row["slot"]))

    group_sizes = Counter()
    for doc_id, text in sorted(docs):
        group_sizes[doc_id] += len(text)
    sizes = shard_sizes(rows, lambda row: len(row["text"]))
    assert len(sizes) == 5 and max(sizes) == smallest_capacity(
        list(group_sizes.values()), 5
    )
    assert [row["doc_id"] for row in rows] == sorted(doc_id for doc_id, _ in docs)
    assert len({row["shard"] for row in rows if row["doc_id"] == 77}) == 1


def test_handles_edge_case_rows_with_more_shards_than_groups(spark):
    docs = with_conflicting_columns(
        table(spark, make_edge_case_rows()), "shard", "range", "offset"
    )
    sharded_df = assign_shards(docs, 40, F.col("doc_id"), F.length("text"))
    rows = records(sharded_df)
    assert_no_python_udfs(sharded_df)
    assert_conflicting_columns_preserved(rows)
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        make_edge_case_rows()
    )
    sizes = shard_sizes(rows, lambda row: len(row["text"] or ""))
    assert max(sizes) == max(len(text or "") for _, text in make_edge_case_rows())


def test_handles_empty_input(spark):
    assert assign_shards(table(spark, []), 4, F.col("doc_id"), F.lit(1)).count() == 0


def test_job_balances_bytes_and_colocates_duplicates(spark, sample_data):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_input(sample_data, "documents")
    }
    rows = records(jobs.balanced_shards(spark, sample_data))
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    text_counts = Counter(texts.values())
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        text_counts
    )
    sizes = shard_sizes(rows, lambda row: row["size"])
    assert len(sizes) == 16
    assert max(sizes) - min(sizes) <= max(
        count * (len(text) + 1) for text, count in text_counts.items()
    )
