"""Structured Streaming jobs.

Each job processes the available input, updates its table in `out_dir` after every micro-batch,
and returns the table. Rerunning with the same `out_dir` resumes from the checkpoint. With a
trigger `interval`, such as "1 minute", the job keeps polling for input until it is stopped.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.domain import LEAGUE_SEASON
from touchline.runtime import resolve_output_dir
from touchline.sources.tables import empty_table
from touchline.streaming import aggregates, summaries
from touchline.streaming.sources import (
    FILE_ID_COLUMN,
    prepare_stream_source_dir,
    list_current_file_ids,
    stream_table,
)
from touchline.streaming.upserts import Transform, UpsertTable

# Split the initial backlog into this many micro-batches to limit the work lost on interruption.
BACKLOG_BATCHES = 3


class LiveTable(NamedTuple):
    """A table upserted on `keys` by applying a stateful transform (`step`) to streaming `sources`."""

    step: Callable[..., DataFrame]
    sources: Sequence[str]
    keys: Sequence[str]

    def update(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        interval: str | None,
    ) -> DataFrame:
        out_dir, table_name = resolve_output_dir(spark, out_dir), self.step.__name__
        num_batches = None if interval else BACKLOG_BATCHES

        def read_stream(source: str) -> DataFrame:
            source_dir = prepare_stream_source_dir(
                spark, data_dir, source, out_dir, num_batches
            )
            return stream_table(spark, source_dir, source, num_batches).drop(
                FILE_ID_COLUMN
            )

        changes = self.step(*map(read_stream, self.sources))
        table = UpsertTable(spark, f"{out_dir}/{table_name}", self.keys, changes.schema)
        table.follow(changes, f"{out_dir}/checkpoints/{table_name}", interval)
        return table.read()


def stream_stat_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the tracked statistics from each page's latest usable fetch."""
    live_table = LiveTable(aggregates.latest_stat_pages, ["raw_pages"], ["url"])
    stat_lines = live_table.update(spark, data_dir, out_dir, interval).select(
        "*", F.inline("lines")
    )
    return stat_lines.select("url", "statistic", "page_id", "home_value", "away_value")


def stream_match_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a typed match table from results and stat lines arriving in either order."""
    live_table = LiveTable(
        aggregates.current_matches, ["result_rows", "stat_lines"], ["match_id"]
    )
    return (
        live_table.update(spark, data_dir, out_dir, interval)
        .filter("is_match")
        .drop("is_match")
    )


def stream_league_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain every league table as matches are inserted, updated or deleted.

    Ranks are computed at read time, since one match can change every team's rank in its league.
    """
    points = _stream_match_summaries(
        summaries.league_points, spark, data_dir, out_dir, interval
    )
    return summaries.build_current_table(points)


def stream_recent_form(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each team's form and xG difference, even when matches arrive out of order."""
    form = _stream_match_summaries(
        summaries.recent_form, spark, data_dir, out_dir, interval
    )
    return summaries.compute_current_form(form)


def stream_latest_standings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each team's latest published rank and points, even if older snapshots arrive late."""
    key_cols = [*LEAGUE_SEASON, "team_name"]
    live_table = LiveTable(aggregates.latest_standings, ["standings_rows"], key_cols)
    return live_table.update(spark, data_dir, out_dir, interval)


def stream_daily_fetches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain crawl metrics: pages fetched, failures and volume per day and page kind."""
    live_table = LiveTable(aggregates.daily_fetches, ["raw_pages"], ["day", "kind"])
    return live_table.update(spark, data_dir, out_dir, interval)


def _stream_match_summaries(
    summarize: Transform,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    interval: str | None,
) -> DataFrame:
    """Summarise new match table files, and return the summaries of all files that still exist."""
    out_dir = resolve_output_dir(spark, out_dir)
    table_name = summarize.__name__
    num_batches = None if interval else BACKLOG_BATCHES
    source_dir = prepare_stream_source_dir(
        spark, data_dir, "match_stats", out_dir, num_batches
    )
    matches = stream_table(spark, source_dir, "match_stats", num_batches)
    table = UpsertTable(
        spark,
        f"{out_dir}/{table_name}",
        summaries.SUMMARY_KEY,
        summarize(empty_table(spark, matches.schema)).schema,
        still_valid=lambda df: df.join(
            list_current_file_ids(spark, source_dir), FILE_ID_COLUMN, "semi"
        ),
    )
    table.follow(matches, f"{out_dir}/checkpoints/{table_name}", interval, summarize)
    return table.read()
