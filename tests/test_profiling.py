"""Profiling metrics match the exact values or stay within their error bounds."""

import math
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import read_input, records
from touchline.domain import NUMERIC_STAT_PREFIXES, SIDES, side_column
from touchline.operators.profiling import QUANTILES, estimate_label_coverage
from touchline.plans.audits import (
    approx_label_coverage,
    approx_stat_quantiles,
    table_inventory,
)


@pytest.fixture(params=["sample_data", "rough_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_one_percent(spark, data):
    groups = defaultdict(list)
    for match in read_input(data, "match_stats"):
        for stat_prefix in NUMERIC_STAT_PREFIXES:
            for value in (match[side_column(stat_prefix, side)] for side in SIDES):
                if value is not None and not math.isnan(value):
                    groups[match["season"], stat_prefix].append(value)
    rows = records(approx_stat_quantiles(spark, data))
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row["season"], row["statistic"]]
        assert row["observations"] == len(values)
        for name, prob in QUANTILES.items():
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values)
                <= (prob + 0.01) * len(values) + 1
            )
            assert (
                sum(value <= row[name] for value in values)
                >= (prob - 0.01) * len(values) - 1
            )


def test_label_coverage_is_within_five_percent(spark, data):
    groups = defaultdict(list)
    for line in read_input(data, "stat_lines"):
        if line["label"] is not None:
            groups[line["label"].strip()].append(line)
    rows = records(approx_label_coverage(spark, data))
    assert len(rows) == len(groups)
    for row in rows:
        lines = groups[row["label"]]
        timestamps = [line["fetched_at"] for line in lines]
        assert (row["first_seen"], row["last_seen"]) == (
            min(timestamps),
            max(timestamps),
        )
        for metric, column in (("matches", "match_id"), ("leagues", "league")):
            exact_count = len({line[column] for line in lines})
            assert row[metric] >= 1 and abs(row[metric] - exact_count) <= max(
                2, 0.05 * exact_count
            )


def test_label_coverage_is_accurate_for_one_million_matches(spark):
    lines = spark.range(2_000_000).select(
        F.lit("Faule").alias("label"),
        (F.col("id") % 1_000_000).cast("string").alias("match_id"),
        F.lit("l").alias("league"),
        F.current_timestamp().alias("fetched_at"),
    )
    assert estimate_label_coverage(lines).first().matches == pytest.approx(
        1_000_000, rel=0.03
    )


def test_table_inventory(spark, data):
    expected = []
    for table_name in (path.stem for path in Path(data).glob("*.parquet")):
        rows = read_input(data, table_name)
        for position, column in enumerate(rows[0], 1):
            non_missing = sum(
                row[column] is not None and row[column] == row[column] for row in rows
            )
            expected.append((table_name, position, column, len(rows), non_missing))
    inventory = table_inventory(spark, data).drop("data_type")
    assert sorted(map(tuple, inventory.collect())) == sorted(expected)
