"""Team-match sort parallelism scales with data size, even with few session shuffle partitions."""

import math
import re

import pytest

from tests.helpers import assert_same_rows, read_input, records
from touchline.catalog import discover_jobs
from touchline.operators import features, ordering
from touchline.plans import inputs
from touchline.runtime import SHUFFLE_PARTITIONS_CONF


@pytest.mark.parametrize(
    "name",
    [
        "finish_feature_matrix",
        "forecast_calibration",
        "preseason_classification_report",
        "preseason_finish_forecast",
        "preseason_training_table",
    ],
)
def test_shuffle_uses_many_partitions_then_coalesces(
    spark, tiny_data, configure, monkeypatch, name
):
    original_store = ordering.store_and_measure
    plans = []

    def spy_store(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        materialized_df, is_small = original_store(df)
        assert materialized_df.rdd.getNumPartitions() == 1
        return materialized_df, is_small

    configure({SHUFFLE_PARTITIONS_CONF: 2})
    original_conf = spark.conf.getAll
    monkeypatch.setattr(ordering, "store_and_measure", spy_store)
    assert discover_jobs()[name](spark, tiny_data).collect()
    assert re.findall(r"hashpartitioning\(league.*team.*, (\d+)\)", plans[0]) == [
        "200",
        "200",
    ]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "name",
    [
        "preseason_training_table",
        "forecast_calibration",
        "preseason_classification_report",
        "preseason_finish_forecast",
    ],
)
def test_sort_partitions_scale_with_row_count(
    spark, tiny_data, configure, monkeypatch, name
):
    original_store = ordering.store_and_measure
    partition_counts = []

    def spy_store(df):
        materialized_df, is_small = original_store(df)
        partition_counts.append(materialized_df.rdd.getNumPartitions())
        return materialized_df, is_small

    configure(
        {
            SHUFFLE_PARTITIONS_CONF: 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g",
        }
    )
    monkeypatch.setattr(ordering, "store_and_measure", spy_store)
    single_task_rows = records(discover_jobs()[name](spark, tiny_data))
    team_match_count = 2 * len(read_input(tiny_data, "merged_matches"))
    rows_per_task = team_match_count // (spark.sparkContext.defaultParallelism + 3)
    configure({"spark.touchline.sortRows": rows_per_task})
    assert_same_rows(records(discover_jobs()[name](spark, tiny_data)), single_task_rows)
    assert partition_counts == [1, math.ceil(team_match_count / rows_per_task)]


def test_row_count_is_computed_when_not_provided(spark, rough_data, configure):
    team_matches = inputs.archive_sides(spark, rough_data)
    single_task_rows = records(features.build_inseason_features(team_matches))
    rows_per_task = team_matches.count() // (spark.sparkContext.defaultParallelism + 3)
    configure({"spark.touchline.sortRows": rows_per_task})
    partitioned_df = features.build_inseason_features(team_matches)
    assert partitioned_df.rdd.getNumPartitions() == math.ceil(
        team_matches.count() / rows_per_task
    )
    assert_same_rows(records(partitioned_df), single_task_rows)


@pytest.mark.parametrize(
    "name", ["preseason_classification_report", "preseason_finish_forecast"]
)
def test_large_archive_is_read_in_small_splits(
    spark, tiny_data, tmp_path, configure, monkeypatch, name
):
    original_store = ordering.store_and_measure
    original_read = inputs.archive_sides
    dfs = []
    partition_counts = []

    def spy_read(*args):
        dfs.append(original_read(*args))
        return dfs[-1]

    def spy_store(df):
        partition_counts.append(dfs[-1].select("*").rdd.getNumPartitions())
        return original_store(df)

    expected = records(discover_jobs()[name](spark, tiny_data))
    archive = spark.read.parquet(f"{tiny_data}/merged_matches.parquet")
    archive.repartition(6).write.parquet(f"{tmp_path}/merged_matches.parquet")
    # openCostInBytes makes each of the six files count as 16 MB when Spark plans input splits.
    file_conf = {
        "openCostInBytes": "16m",
        "maxPartitionBytes": "1g",
        "minPartitionNum": 1,
    }
    configure({f"spark.sql.files.{key}": value for key, value in file_conf.items()})
    original_conf = spark.conf.getAll
    monkeypatch.setattr(inputs, "archive_sides", spy_read)
    monkeypatch.setattr(ordering, "store_and_measure", spy_store)
    assert_same_rows(records(discover_jobs()[name](spark, str(tmp_path))), expected)
    assert partition_counts == [6]
    assert spark.conf.getAll == original_conf
