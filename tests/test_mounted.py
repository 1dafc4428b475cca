"""On a mounted filesystem, tasks use Arrow to write new tables and to read entire tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import (
    assert_matches_reference_sql,
    assert_same_rows,
    list_data_files,
    records,
)
from touchline.plans import maintenance
from touchline.runtime import CHUNK_ROWS_CONF
from touchline.sources import mounted
from touchline.sources.schemas import ROW_ORDER
from touchline.sources.season_table import SeasonTable
from touchline.sources.tables import get_declared_schema, read_table


def test_refresh_uses_hadoop_writer_only_for_changed_seasons(
    spark, rough_data, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    written_paths = []

    def spy_parquet(writer, path):
        written_paths.append(path)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    result_df = maintenance.refresh_changed_seasons(spark, rough_data)
    assert_matches_reference_sql(result_df, "refresh_changed_seasons", rough_data)
    assert len(written_paths) == 1


def test_arrow_and_spark_write_same_partitions(
    spark, rough_data, tmp_path, configure, monkeypatch
):
    def write_and_inspect(out_dir):
        table = SeasonTable(spark, f"file://{out_dir}", "match_stats")
        table.append(read_table(spark, rough_data, "match_stats"))
        files = Counter(
            (
                path.parent.relative_to(out_dir),
                repr(pq.ParquetFile(path).read().to_pylist()),
            )
            for path in list_data_files(out_dir)
        )
        return files, spark.read.parquet(table.path).schema

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    arrow_output = write_and_inspect(tmp_path / "by arrow")
    monkeypatch.setattr(mounted, "mounted_path", lambda *_: None)
    assert arrow_output[0] and arrow_output == write_and_inspect(tmp_path / "by spark")


def test_arrow_and_spark_read_same_rows(spark, rough_data, tmp_path):
    matches = read_table(spark, rough_data, "match_stats")
    table = SeasonTable(spark, f"file://{tmp_path}/a store", "match_stats")
    table.append(matches)
    table.append(matches.filter("id % 2 = 0"))
    table.replace(matches.limit(0), seasons=matches.filter("league = 'Open'"))
    # Simulate temporary files left by interrupted writes, which readers must ignore.
    for name in (".attempt-1", "_temporary/part-0"):
        temp_file = min(list_data_files(tmp_path)).parent / name
        temp_file.parent.mkdir(exist_ok=True)
        temp_file.write_bytes(b"not parquet")

    arrow_df = table.read()
    spark_df = table.read(around=matches)
    assert spark_df.inputFiles() and not arrow_df.inputFiles()
    assert arrow_df.schema == spark_df.schema
    table.append(matches)
    assert_same_rows(records(arrow_df), records(spark_df))


def test_large_partition_is_fully_read_by_multiple_tasks(spark, tmp_path, configure):
    configure({CHUNK_ROWS_CONF: 5000})
    points = spark.range(30_000).selectExpr(
        *("'a' as league", "'2024/25' as season", "string(id) as team"),
        *("id as points_total", "int(id) as rank"),
    )
    table = SeasonTable(spark, str(tmp_path), "season_points")
    table.append(points)
    assert sorted(table.read().collect()) == sorted(points.collect())
    assert table.read().selectExpr("spark_partition_id()").distinct().count() > 1


def test_unmounted_storage_falls_back_to_spark_reader(
    spark, rough_data, tmp_path, monkeypatch
):
    matches = read_table(spark, rough_data, "match_stats")
    table = SeasonTable(spark, str(tmp_path), "match_stats")
    table.append(matches)
    monkeypatch.setattr("touchline.sources.season_table.mounted_path", lambda *_: None)
    assert table.read().inputFiles()
    assert_same_rows(records(table.read()), records(matches))


def test_task_retry_does_not_duplicate_rows(spark, tmp_path, monkeypatch):
    rows = (
        spark.range(50)
        .selectExpr("id", "string(id % 5) as part")
        .repartition(3, "part")
    )
    collect = type(rows).collect
    with monkeypatch.context() as patch:
        patch.setattr(
            type(rows), "collect", lambda df: collect(df.select("*")) + collect(df)
        )
        mounted.write_partitions(
            rows.sortWithinPartitions("part"), ["part"], str(tmp_path)
        )
    assert sorted(
        row.id for row in spark.read.parquet(str(tmp_path)).collect()
    ) == list(range(50))


def test_append_succeeds_after_empty_initial_write(spark, rough_data, tmp_path):
    matches = read_table(spark, rough_data, "match_stats")
    table = SeasonTable(spark, str(tmp_path / "new"), "match_stats")
    table.append(matches.limit(0))
    assert not table.exists()
    table.append(matches)
    assert table.read().count() == matches.count()


@pytest.mark.parametrize("name", ROW_ORDER)
def test_every_season_table_has_integer_hash_key(name):
    assert get_declared_schema(name)[ROW_ORDER[name][0]].dataType.simpleString() in (
        "int",
        "bigint",
    )
