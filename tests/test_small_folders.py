"""Test file, task and scan overhead for tables with many small league-season partitions."""

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_matches_reference_sql, list_data_files
from touchline.plans import end_to_end, maintenance, resumable_load
from touchline.runtime import CHUNK_ROWS_CONF
from touchline.sources.season_table import SeasonTable
from touchline.sources.tables import read_table


@pytest.fixture
def points(spark):
    """Return season points for two leagues per core, each with one team and three seasons."""
    return spark.range(6 * spark.sparkContext.defaultParallelism).selectExpr(
        *("string(id div 3) as league", "string(id % 3) as season", "'Ash' as team"),
        *("id as points_total", "1 as rank"),
    )


def test_small_files_share_scan_tasks(spark, points, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": "1m", "spark.sql.shuffle.partitions": 2}
    )
    table = SeasonTable(spark, str(tmp_path), "season_points")
    table.append(points)
    assert table.read().rdd.getNumPartitions() < len(list_data_files(tmp_path))
    assert sorted(table.read().collect()) == sorted(points.collect())


def test_merge_stage_does_not_rescan_source_files(
    spark, tiny_data, tmp_path, monkeypatch
):
    matches = read_table(spark, tiny_data, "match_stats")
    captured_dfs = []
    SeasonTable(spark, str(tmp_path), "match_stats").append(matches)
    monkeypatch.setattr(
        end_to_end, "write_archive", lambda *tables: captured_dfs.extend(tables)
    )
    end_to_end._run_merge_stage(spark, str(tmp_path))
    assert (
        captured_dfs[0].count() == matches.count() and not captured_dfs[0].inputFiles()
    )


def test_small_league_is_written_by_one_task_without_sidecar_files(
    spark, points, tmp_path
):
    SeasonTable(spark, str(tmp_path), "season_points").append(points)
    league_dirs = list(tmp_path.glob("*/league_folder=*"))
    assert league_dirs
    for league_dir in league_dirs:
        files = [path.name for path in league_dir.rglob("*") if path.is_file()]
        assert len(files) == 3 and len({name.split("-")[1] for name in files}) == 1


def test_corrupt_parquet_page_fails_checksum(spark, points, tmp_path):
    table = SeasonTable(spark, str(tmp_path), "season_points")
    table.append(points.limit(1))
    (path,) = list_data_files(tmp_path)
    column = pq.read_metadata(path).row_group(0).column(3)
    data = bytearray(path.read_bytes())
    # Simulate corruption by flipping a bit in the last byte of a column chunk.
    data[column.data_page_offset + column.total_compressed_size - 1] ^= 1
    path.write_bytes(data)
    with pytest.raises(Exception, match="(?i)checksum"):
        table.read().collect()


def test_loader_validates_only_batches_it_loads(
    spark, rough_data, tmp_path, monkeypatch
):
    original_check = resumable_load.results.check_matches
    validated_counts = []

    def spy_check_matches(results_df, stat_lines_df):
        validated_counts.append(results_df.count())
        return original_check(results_df, stat_lines_df)

    monkeypatch.setattr(resumable_load.results, "check_matches", spy_check_matches)
    loader = resumable_load.ResumableLoader(spark, str(tmp_path), waves=3)
    loader.run(
        *(
            read_table(spark, rough_data, name)
            for name in ("result_rows", "stat_lines")
        ),
        1,
    )
    assert validated_counts == [sum(row.listed for row in loader.ledger().collect())]


def test_table_creation_is_atomic(spark, points, tmp_path, configure):
    configure({"spark.sql.adaptive.enabled": False})
    table = SeasonTable(spark, str(tmp_path), "season_points")
    failing_df = points.drop("team").selectExpr(
        "*", "string(raise_error('lost')) as team"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert not (tmp_path / "season_points.parquet").exists()
    table.replace(points)
    assert [path.name for path in tmp_path.iterdir()] == ["season_points.parquet"]
    assert sorted(table.read().collect()) == sorted(points.collect())


def test_new_squad_table_is_read_once_for_result(spark, tiny_data, monkeypatch):
    original_read, tables_read = SeasonTable.read, []

    def spy_read(table, **options):
        tables_read.append(table.name)
        return original_read(table, **options)

    monkeypatch.setattr(SeasonTable, "read", spy_read)
    result_df = maintenance.replace_season_values(spark, tiny_data)
    assert_matches_reference_sql(result_df, "replace_season_values", tiny_data)
    assert tables_read == ["squad_snapshots"]


def test_refreshed_points_table_has_one_file_per_partition(spark, tiny_data, tmp_path):
    maintenance.refresh_changed_seasons(spark, tiny_data, str(tmp_path))
    assert {len(list(path.parent.iterdir())) for path in list_data_files(tmp_path)} == {
        1
    }


def test_only_large_leagues_are_split_across_files(spark, tmp_path, configure):
    configure({CHUNK_ROWS_CONF: 50})
    table = SeasonTable(spark, str(tmp_path), "standings")
    fetches_df = spark.range(220).selectExpr(
        "1000000 * id as page_id",
        "if(id < 20, 'small', 'large') as league",
        "'2024/25' as season",
    )
    table.append(table.read().unionByName(fetches_df, allowMissingColumns=True))
    leagues = [
        path.parent.parent.name.split("_")[1] for path in list_data_files(tmp_path)
    ]
    assert leagues.count("folder=small") == 1 and leagues.count("folder=large") > 4
    assert table.read().count() == 220
