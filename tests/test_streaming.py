"""Streams give the batch result however rows arrive and wherever they are stopped."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    make_arrow_table,
    assert_matches_reference_sql,
    assert_same_rows,
    read_input,
    records,
    write_input,
)
from touchline.plans import maintenance, sql, streams
from touchline.sources.season_table import SeasonTable
from touchline.sources.tables import read_table
from touchline.streaming.sources import ReplacedInput
from touchline.streaming.upserts import UpsertTable

SOURCES = {
    streams.stream_stat_pages: ["raw_pages"],
    streams.stream_match_ingest: ["result_rows", "stat_lines"],
    streams.stream_league_points: ["match_stats"],
    streams.stream_recent_form: ["match_stats"],
    streams.stream_latest_standings: ["standings_rows"],
    streams.stream_daily_fetches: ["raw_pages"],
}


def write_micro_batch(source, target, tables, part, parts=3):
    """Add a random third of each table to its watched folder."""
    for name in tables:
        rows = read_input(source, name)
        random.Random(7).shuffle(rows)
        folder = Path(target, f"{name}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(name, rows[part::parts]), folder / ".arriving")
        (folder / ".arriving").rename(folder / f"{part}.parquet")


@pytest.mark.parametrize("job", SOURCES, ids=lambda job: job.__name__)
def test_a_stream_that_fails_after_a_write_resumes(
    spark, rough_data, tmp_path, monkeypatch, job
):
    watched = str(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    write_micro_batch(rough_data, watched, SOURCES[job], 0)
    job(spark, watched, out_dir)

    upsert = UpsertTable.upsert

    def write_and_fail(table, changes, batch):
        upsert(table, changes, batch)
        raise InterruptedError

    write_micro_batch(rough_data, watched, SOURCES[job], 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", write_and_fail)
        job(spark, watched, out_dir)

    write_micro_batch(rough_data, watched, SOURCES[job], 2)
    resumed = job(spark, watched, out_dir)
    if job.__name__ in sql.list_sql_queries():
        assert_matches_reference_sql(resumed, job.__name__, rough_data)
    else:
        assert_same_rows(records(resumed), records(job(spark, rough_data)))


def test_match_streams_follow_corrections_and_removals(spark, tiny_data, tmp_path):
    stored = f"{tmp_path}/stored table"
    out_dir = f"{tmp_path}/out"
    table = SeasonTable(spark, stored, "match_stats")

    def assert_current(name):
        as_one_file = write_input(tmp_path / name, match_stats=records(table.read()))
        for job in (streams.stream_league_points, streams.stream_recent_form):
            assert_matches_reference_sql(
                job(spark, stored, out_dir), job.__name__, as_one_file
            )

    matches = read_table(spark, tiny_data, "match_stats")
    table.append(matches)
    assert_current("before")
    maintenance.upsert_match_scores(spark, tiny_data, stored)
    older = matches.filter("season < '2023/24'")
    table.replace(older.filter("season = '2022/23' and id % 2 = 0"), seasons=older)
    assert_current("after")


def test_a_single_file_that_is_replaced_is_refused(spark, tiny_data, tmp_path):
    matches = read_input(tiny_data, "match_stats")
    folder = write_input(tmp_path, match_stats=matches[:50])
    out_dir = f"{tmp_path}/out"
    streams.stream_league_points(spark, folder, out_dir)
    write_input(tmp_path, match_stats=matches)
    with pytest.raises(ReplacedInput, match="match_stats.parquet has changed"):
        streams.stream_league_points(spark, folder, out_dir)


def test_a_single_file_is_streamed_in_several_batches_and_only_once(
    spark, tiny_data, tmp_path
):
    for _ in range(2):
        points = streams.stream_league_points(spark, tiny_data, str(tmp_path))
        assert_matches_reference_sql(points, "stream_league_points", tiny_data)
        assert len(list((tmp_path / "league_points").iterdir())) == 3


def test_with_an_interval_a_stream_keeps_watching_its_folder(
    spark, rough_data, tmp_path
):
    watched = tmp_path / "in"
    out_dir = str(tmp_path / "out")
    (watched / "match_stats.parquet").mkdir(parents=True)
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            streams.stream_league_points, spark, str(watched), out_dir, "1 second"
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for part in range(3):
                write_micro_batch(rough_data, watched, ["match_stats"], part)
                while (
                    sum(batch.numInputRows > 0 for batch in query.recentProgress)
                    <= part
                ):
                    query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_reference_sql(job.result(), "stream_league_points", rough_data)


def test_upserts_with_snapshots_and_an_unfinished_batch(spark, tmp_path):
    def changes(**values):
        return spark.createDataFrame(values.items(), "key string, value int")

    table = UpsertTable(
        spark, str(tmp_path), ["key"], changes().schema, snapshot_every=3
    )
    assert table.read().isEmpty()
    for batch, rows in enumerate([changes(a=1, b=1), changes(a=2), changes(c=3)]):
        table.upsert(rows, batch)
    table.upsert(changes(c=3), 2)
    table.upsert(changes(b=4), 3)
    assert dict(table.read().collect()) == {"a": 2, "b": 4, "c": 3}
    folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert folders == {"000000000002-snapshot", "000000000003-changes"}
    assert {path.name for path in tmp_path.iterdir()} == folders

    (tmp_path / "000000000003-changes" / "_SUCCESS").unlink()
    assert dict(table.read().collect()) == {"a": 2, "b": 1, "c": 3}

    later_run = UpsertTable(
        spark, str(tmp_path), ["key"], changes().schema, snapshot_every=3
    )
    for batch in range(3, 9):
        later_run.upsert(changes(b=batch), batch)
    assert dict(later_run.read().collect()) == {"a": 2, "b": 8, "c": 3}
    assert later_run.superseded() == [f"{tmp_path}/000000000002-snapshot"]
    assert len(list(tmp_path.iterdir())) == 2
