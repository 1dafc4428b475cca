"""Tests for source mixing: exact Poisson quantiles, target proportions and global shuffling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import records
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)
from touchline.llm.mixing import mix_sources, poisson_quantile
from touchline.runtime import CHUNK_ROWS_CONF


def reference_poisson_quantile(probability, mean):
    count, cdf = 0, math.exp(-mean)
    while cdf < probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def make_skewed_corpus(spark):
    """Create sources of 16,000, 3,000 and 1,000 documents, with 10x longer texts in the last."""
    return spark.range(20_000).selectExpr(
        "id AS doc_id",
        "repeat('x', if(id % 20 = 0, 99, 9)) AS text",
        "CASE WHEN id % 20 > 3 THEN 'web' WHEN id % 20 > 0 THEN 'code' END AS source",
    )


def output_bytes(rows):
    bytes_by_source = Counter()
    for row in rows:
        bytes_by_source[row["source"]] += len(row["text"]) + 1
    return bytes_by_source


def test_poisson_quantile_matches_reference(spark):
    means = (0.0, 1e-9, 0.3, 1.0, 4.5, 60.0, 2000.0)
    cases = [
        (probability, mean)
        for probability in (0.0, 1e-6, 0.3, 0.5, 0.9, 0.999999)
        for mean in means
    ]
    cases_df = spark.createDataFrame(cases, ["chance", "mean"])
    actual = cases_df.select(poisson_quantile(F.col("chance"), F.col("mean"))).collect()
    assert [count for (count,) in actual] == [
        reference_poisson_quantile(*case) for case in cases
    ]


def test_poisson_sampling_matches_weights_and_shuffles_globally(spark, cramped_spark):
    weights = {"web": 1, "code": 2, None: 1, "absent": 5}
    rows = records(mix_sources(make_skewed_corpus(spark), weights, scale=2))
    assert output_bytes(rows) == pytest.approx(
        {"web": 145e3, "code": 290e3, None: 145e3}, rel=0.06
    )

    counts = Counter(row["doc_id"] for row in rows if row["source"] == "web")
    draws = [*counts.values(), *[0] * (16_000 - len(counts))]
    assert (np.mean(draws), np.var(draws)) == pytest.approx(
        (145 / 160, 145 / 160), rel=0.05
    )
    assert sorted((row["doc_id"], row["copy"]) for row in rows) == sorted(
        {
            (row["doc_id"], copy_index)
            for row in rows
            for copy_index in range(row["n_copies"])
        }
    )

    shuffle_keys = [row["shuffle_key"] for row in rows]
    assert shuffle_keys == sorted(shuffle_keys)
    assert abs(np.corrcoef(shuffle_keys, [row["doc_id"] for row in rows])[0, 1]) < 0.02
    assert (
        records(
            mix_sources(
                make_skewed_corpus(cramped_spark).repartition(5), weights, scale=2
            )
        )
        == rows
    )


def test_default_weights_use_square_root_of_source_size(spark):
    mixed_df = mix_sources(make_skewed_corpus(spark), size=F.lit(1))
    sqrt_sizes = {"web": 16_000**0.5, "code": 3000**0.5, None: 1000**0.5}
    expected_rates = {
        source: 20_000 / sum(sqrt_sizes.values()) / sqrt_size
        for source, sqrt_size in sqrt_sizes.items()
    }
    assert dict(
        mixed_df.select("source", "rate").distinct().collect()
    ) == pytest.approx(expected_rates)


def test_excludes_unlisted_sources_and_varies_by_seed(spark):
    mixtures = (
        mix_sources(make_skewed_corpus(spark), {"code": 1}, scale=0.1, seed=seed)
        for seed in (1, 2)
    )
    seed1_rows, seed2_rows = map(records, mixtures)
    assert set(output_bytes(seed1_rows)) == {"code"} and seed1_rows != seed2_rows
    assert mix_sources(make_skewed_corpus(spark), {}).count() == 0
    with pytest.raises(ValueError, match="negative"):
        mix_sources(make_skewed_corpus(spark), {"code": -1})


def test_identical_rows_do_not_cause_partition_skew(spark, configure):
    configure({CHUNK_ROWS_CONF: 100})
    null_docs = spark.range(8000, numPartitions=40).selectExpr(
        "bigint(null) AS doc_id", "string(null) AS text", "'web' AS source"
    )
    mixed_df = mix_sources(null_docs, scale=5)
    partition_sizes = [
        count for _, count in mixed_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == pytest.approx(40_000, rel=0.2) and max(
        partition_sizes
    ) < 0.22 * sum(partition_sizes)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(
        table(spark, make_edge_case_rows()), "rate", "draw", "copy"
    )
    rows = records(mix_sources(docs, scale=20))
    assert_conflicting_columns_preserved(rows)
    first_copies = Counter(
        (row["doc_id"], row["text"]) for row in rows if row["copy"] == 0
    )
    assert first_copies == Counter(make_edge_case_rows())
    assert mix_sources(table(spark, [])).count() == 0
