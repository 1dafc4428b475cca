"""Tests for table maintenance: overwrite scope, reruns and recovery after interruption."""

import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_reference_sql,
    assert_same_rows,
    list_data_files,
    read_input,
    records,
    run_reference_sql,
    write_input,
)
from touchline.operators import archive, match_table
from touchline.operators.cleaning import harmonize_columns, unpivot_percent_columns
from touchline.plans import (
    cleaning,
    inputs,
    maintenance,
    merging,
    resumable_load,
    tables,
)
from touchline.runtime import get_checkpoint_dir
from touchline.sources.season_table import SeasonTable
from touchline.sources.tables import SchemaMismatchError, read_table


def match(league, row_id, match_id, home_score=1):
    fields = {
        "home_team": "Ash",
        "away_team": "Birch",
        "home_score": home_score,
        "away_score": 1,
    }
    return {
        "league": league,
        "season": "2024/25",
        "id": row_id,
        "match_id": match_id,
        **fields,
    }


def listing(league, fetch_id, match_id, home_score):
    cells = {
        "home_score": str(home_score),
        "away_score": "1",
        "link": f"/{match_id}/#/x",
    }
    return match(league, None, None) | {"fetch_id": fetch_id, "pos": 1, **cells}


def list_league_files(data_dir, league):
    return {
        path
        for path in list_data_files(data_dir)
        if f"league_folder={league}_" in str(path)
    }


def test_schema_error_names_missing_column(spark, tiny_data, tmp_path):
    archive_df = read_table(spark, tiny_data, "merged_matches")
    archive_df.drop("xg_away").write.parquet(f"{tmp_path}/merged_matches.parquet")
    with pytest.raises(SchemaMismatchError, match="merged_matches.*xg_away"):
        merging.load_merged_matches(spark, str(tmp_path))


def test_append_rejects_schema_mismatch(spark, tiny_data, tmp_path):
    table = SeasonTable(spark, str(tmp_path), "match_stats")
    batch_df = read_table(spark, tiny_data, "match_stats").withColumn(
        "home_score", F.lit("")
    )
    with pytest.raises(SchemaMismatchError, match="home_score"):
        table.append(batch_df)
    assert not table.exists()


def test_harmonize_columns_falls_back_or_reports_missing_column(spark, tiny_data):
    legacy_df = read_table(spark, tiny_data, "legacy_matches")
    fallback_df = harmonize_columns(legacy_df.drop("home_corners"), ["corner_home"])
    assert fallback_df.filter("corners_home is distinct from corner_home").isEmpty()
    with pytest.raises(ValueError, match="yellow_cards of the away side"):
        harmonize_columns(legacy_df.drop("away_yellows"), [])


def test_unpivot_handles_missing_away_column_or_percent_sign(spark):
    legacy_df = spark.createDataFrame(
        [(1, "7%", "7")], "row_id int, a_home string, b_home string"
    )
    assert list(
        map(tuple, unpivot_percent_columns(legacy_df, ["row_id"]).collect())
    ) == [(1, "a", 7.0, None)]
    assert unpivot_percent_columns(legacy_df.drop("a_home"), ["row_id"]).isEmpty()


def test_accepted_and_rejected_rows_are_written_to_separate_partitions(
    spark, rough_data, tmp_path
):
    typed_df = cleaning.type_standings(spark, rough_data, str(tmp_path))
    accepted_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/typed_standings.parquet/outcome={outcome}")
        for outcome in ("accepted", "rejected")
    )
    assert accepted_df.count() == typed_df.filter("reject_reason is null").count() > 0
    assert (
        rejected_df.count() == rejected_df.filter("raw_cells is not null").count() > 0
    )


def test_reading_one_league_prunes_other_partitions(spark, rough_data, tmp_path):
    matches_df = read_table(spark, rough_data, "match_stats")
    table = SeasonTable(spark, str(tmp_path), "match_stats")
    table.append(matches_df)
    for path in list_league_files(tmp_path, "open"):
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not parquet")
    league_df = matches_df.filter("league = 'Open'")
    assert table.read(around=league_df).count() == league_df.count() > 0
    assert table.read(around=matches_df.limit(0)).isEmpty()


def test_replace_overwrites_only_target_partition(spark, tmp_path):
    matches = [match(f"l{i}", 1, "x") for i in range(600)]
    matches.append(match("l7", 1, "y") | {"season": "2023/24"})
    matches_df = read_table(
        spark, write_input(tmp_path / "in", match_stats=matches), "match_stats"
    )
    table = SeasonTable(spark, f"{tmp_path}/out", "match_stats")
    table.append(matches_df)
    files_before = list_data_files(table.path)
    assert len({path.parent for path in files_before}) == len(files_before) == 601

    partition_filter = "league = 'l7' and season = '2024/25'"
    table.replace(
        matches_df.filter(partition_filter).withColumn("home_score", F.lit(9))
    )
    (removed_file,), (added_file,) = (
        files_before - list_data_files(table.path),
        list_data_files(table.path) - files_before,
    )
    assert removed_file.parent == added_file.parent
    assert (
        spark.read.parquet(str(added_file)).filter(partition_filter).first().home_score
        == 9
    )


def test_failed_replace_leaves_table_unchanged(spark, tiny_data, tmp_path):
    matches_df = read_table(spark, tiny_data, "match_stats")
    table = SeasonTable(spark, str(tmp_path), "match_stats")
    table.append(matches_df)
    failing_expr = F.when(F.col("id") == 50, F.raise_error(F.lit("lost"))).otherwise(0)
    with pytest.raises(Exception, match="lost"):
        table.replace(matches_df.withColumn("home_score", failing_expr))
    assert_same_rows(records(table.read()), records(matches_df))


def test_append_preserves_existing_files(spark, tiny_data, tmp_path):
    first_run = records(maintenance.append_match_batch(spark, tiny_data, str(tmp_path)))
    files_before = list_data_files(tmp_path)
    second_run = records(
        maintenance.append_match_batch(spark, tiny_data, str(tmp_path))
    )
    assert files_before < list_data_files(tmp_path)
    keys = {(row["league"], row["season"], row["id"]) for row in second_run}
    assert (
        len(keys)
        == len(second_run)
        == len(first_run) + sum(row["appended"] for row in first_run)
    )


def test_upsert_preserves_statistics_and_is_idempotent(spark, tmp_path):
    matches = [match("a", 4, "x") | {"xg_home": 1.5}, match("b", 1, "y")]
    result_rows = [
        listing("a", 1, "x", 3),
        listing("a", 2, "z", 0),
        listing("b", 3, "y", 1),
    ]
    data_dir = write_input(tmp_path, match_stats=matches, result_rows=result_rows)
    out_dir = f"{tmp_path}/out"

    def upsert():
        merged_df = maintenance.upsert_match_scores(spark, data_dir, out_dir)
        return sorted(
            map(
                tuple,
                merged_df.select("match_id", "id", "home_score", "action").collect(),
            )
        )

    assert upsert() == [
        ("x", 4, 3, "updated"),
        ("y", 1, 1, "unchanged"),
        ("z", 5, 0, "inserted"),
    ]
    assert (
        read_table(spark, out_dir, "match_stats").filter("id = 4").first().xg_home
        == 1.5
    )
    files_before = list_data_files(out_dir)
    assert upsert() == [
        (*row, "unchanged") for row in [("x", 4, 3), ("y", 1, 1), ("z", 5, 0)]
    ]
    assert list_data_files(out_dir) == files_before


def test_refresh_rewrites_only_changed_seasons(spark, tmp_path):
    matches = [match("a", 1, "x"), match("b", 1, "y")]
    out_dir = f"{tmp_path}/out"
    first_dir = write_input(tmp_path / "first", match_stats=matches, result_rows=[])
    assert (
        maintenance.refresh_changed_seasons(spark, first_dir, out_dir)
        .filter("refreshed")
        .isEmpty()
    )
    files_before = {league: list_league_files(out_dir, league) for league in "ab"}

    result_rows = [listing("a", 1, "x", 0), listing("b", 2, "y", 1)]
    second_dir = write_input(
        tmp_path / "second", match_stats=matches, result_rows=result_rows
    )
    leaders_df = maintenance.refresh_changed_seasons(spark, second_dir, out_dir).filter(
        "rank = 1"
    )
    assert sorted((r.league, r.team, r.refreshed) for r in leaders_df.collect()) == [
        ("a", "Birch", True),
        ("b", "Ash", False),
    ]
    assert list_league_files(out_dir, "b") == files_before["b"]
    assert list_league_files(out_dir, "a").isdisjoint(files_before["a"])


def test_merge_scores_detects_updates_and_inserts_in_one_join(
    spark, tmp_path, monkeypatch
):
    matches = [match("a", 1, "x"), match("a", 2, "x", 3), match("a", 3, "y", None)]
    matches.append(match("a", 4, None))
    result_rows = [
        listing("a", 1, "x", 3),
        listing("a", 2, "y", 0),
        listing("a", 3, "z", 2),
    ]
    data_dir = write_input(tmp_path, match_stats=matches, result_rows=result_rows * 2)
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    input_dfs = (
        read_table(spark, data_dir, name) for name in ("match_stats", "result_rows")
    )
    changes_df, merged_df = match_table.merge_scores(*input_dfs)
    actions = sorted(changes_df.select("id", "action").collect())
    assert actions == [(1, "updated"), (3, "updated"), (5, "inserted")]
    scores = sorted(merged_df.select("id", "home_score").collect())
    assert scores == [(1, 3), (2, 3), (3, 0), (4, 1), (5, 2)]
    assert len(re.findall("Join .*match_id", "".join(plans))) == 1


def test_stale_squad_fetch_does_not_overwrite_newer_data(spark, tmp_path):
    def ingest_fetch(fetch_id, league, age):
        market_values = {"market_value_avg": "-", "market_value_total": "-"}
        row = {
            "fetch_id": fetch_id,
            "pos": 1,
            "league": league,
            "season": "2024/25",
            **market_values,
        }
        data_dir = write_input(
            tmp_path / str(fetch_id), squad_value_rows=[row | {"avg_age": age}]
        )
        squads_df = maintenance.replace_season_values(
            spark, data_dir, f"{tmp_path}/out"
        )
        return dict(squads_df.select("league", "avg_age").collect())

    assert ingest_fetch(5, "a", "25") == {"a": 25}
    assert ingest_fetch(1, "b", "21") == {"a": 25, "b": 21}
    assert ingest_fetch(4, "a", "24") == {"a": 25, "b": 21}
    assert ingest_fetch(8, "a", "unreadable") == {"b": 21}
    assert ingest_fetch(7, "a", "27") == {"b": 21}


def test_load_resumes_after_interruption_between_table_and_ledger_writes(
    spark, rough_data, tmp_path, monkeypatch
):
    input_dfs = [
        read_table(spark, rough_data, name) for name in ("result_rows", "stat_lines")
    ]
    loader = resumable_load.ResumableLoader(spark, str(tmp_path), waves=3)
    checkpoints_before = set(Path(get_checkpoint_dir(spark)).iterdir())
    assert loader.run(*input_dfs, stop_after=1) == 1
    first_batch_files = list_data_files(tmp_path)

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(resumable_load, "write_table", interrupt)
        loader.run(*input_dfs)

    assert loader.run(*input_dfs) == 2
    assert first_batch_files < list_data_files(tmp_path)
    assert loader.run(*input_dfs) == 0
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == checkpoints_before
    assert_matches_reference_sql(loader.audit(), "resume_match_ingest", rough_data)
    assert_matches_reference_sql(loader.table.read(), "join_results_stats", rough_data)


@pytest.mark.parametrize("source", ["sample_data", "rough_data"])
def test_drops_rerun_duplicates(spark, request, source, tmp_path):
    data_dir = request.getfixturevalue(source)
    rows_by_key = defaultdict(list)
    dedup_columns = (
        "league",
        "season",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
    )
    for row in sorted(read_input(data_dir, "match_stats"), key=lambda row: row["id"]):
        null_team_key = (
            row["id"] if None in (row["home_team"], row["away_team"]) else None
        )
        rows_by_key[null_team_key, *(row[column] for column in dedup_columns)].append(
            row
        )
    expected = [rows[0] | {"copies": len(rows)} for rows in rows_by_key.values()]
    deduplicated_df = maintenance.drop_rerun_duplicates(spark, data_dir, str(tmp_path))
    assert_same_rows(records(deduplicated_df), expected)
    rerun_df = maintenance.drop_rerun_duplicates(spark, str(tmp_path), str(tmp_path))
    assert_same_rows(records(rerun_df), [row | {"copies": 1} for row in expected])


def test_write_archive_aborts_on_join_fanout(spark, tiny_data, tmp_path):
    matches_df = read_table(spark, tiny_data, "match_stats")
    squads_df = inputs.load_current_squads(spark, tiny_data)
    standings_df = inputs.load_current_standings(spark, tiny_data)
    with pytest.raises(RuntimeError, match="nothing was written"):
        merging.write_archive(
            matches_df, squads_df.union(squads_df), standings_df, str(tmp_path)
        )
    assert not list_data_files(tmp_path)


def test_merge_joins_are_evaluated_once(spark, tiny_data, tmp_path, monkeypatch):
    original_merge = archive.merge_archive
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    def spy_merge(*input_dfs):
        merged_df = original_merge(*input_dfs)
        return merged_df.mapInArrow(count_rows, merged_df.schema)

    monkeypatch.setattr(archive, "merge_archive", spy_merge)
    assert (
        merging.build_merged_matches(spark, tiny_data, str(tmp_path)).count()
        == row_counter.value
    )


def test_built_archive_preserves_source_seasons(spark, tiny_data, tmp_path):
    merging.build_merged_matches(spark, tiny_data, str(tmp_path))
    key_columns = ["league", "season", "team"]
    counts_df = tables.coverage_counts(spark, str(tmp_path)).select(
        *key_columns, "team_rows"
    )
    expected = (
        run_reference_sql("league_table", tiny_data)
        .select([*key_columns, "matches"])
        .to_pylist()
    )
    assert_same_rows(
        records(counts_df.withColumnRenamed("team_rows", "matches")), expected
    )
