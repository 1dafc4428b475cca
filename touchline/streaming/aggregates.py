"""Stateful streaming aggregations. Each emits one updated row per changed key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.domain import FETCH_ORDER, LEAGUE_SEASON, STATISTIC_COLUMNS, STATISTICS
from touchline.functions.text import ordinal, to_integer, trimmed
from touchline.operators import results, statistics
from touchline.operators.skew import get_latest_per_key
from touchline.sources.pages import parse_pages

_SECONDS_PER_DAY = 86_400


def latest_stat_pages(pages: DataFrame) -> DataFrame:
    """Return the tracked statistic `lines` of each URL's latest stats page with a labelled block."""

    def parse_stat_line(cells: Column) -> Column:
        label, home, away = (trimmed(cells[i]) for i in range(3))
        statistic = statistics.label_to_stem(label, home, away).alias("statistic")
        return F.struct(statistic, home.alias("home_value"), away.alias("away_value"))

    def get_last_line(stem: Column) -> Column:
        return F.try_element_at(
            F.filter("lines", lambda line: line.statistic == stem), F.lit(-1)
        )

    stat_pages = pages.filter(F.col("kind") == "stats").select(
        "page_id", "kind", "url", "html"
    )
    labelled_pages = parse_pages(stat_pages).filter(
        F.exists("rows", lambda cells: cells[0].isNotNull())
    )
    stems = F.lit([statistic.stem for statistic in STATISTICS])
    all_lines = labelled_pages.select(
        "url", "page_id", F.transform("rows", parse_stat_line).alias("lines")
    )
    tracked_lines = all_lines.withColumn(
        "lines", F.array_compact(F.transform(stems, get_last_line))
    )
    return get_latest_per_key(tracked_lines, ["url"], ["page_id"])


def current_matches(listed: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the latest valid result per match ID, with typed statistics from the latest fetch.

    Both streams feed one aggregation, which buffers either side in state until the other arrives.
    `is_match` is false until then, and reverts to false if a later fetch is malformed.
    """
    result = F.struct(
        *FETCH_ORDER, *LEAGUE_SEASON, *results.TEAM_COLUMNS, *results.SCORE_COLUMNS
    )
    valid_results = results.get_valid_results(listed).select(
        "match_id", result.alias("result")
    )
    state = (
        valid_results.unionByName(
            statistics.map_stat_labels(lines), allowMissingColumns=True
        )
        .groupBy("match_id")
        .agg(F.max("result").alias("result"), *statistics.build_pivot_aggregates())
    )
    is_match = F.isnotnull("result") & F.col("has_labels") & F.isnull("reject_reason")
    return (
        statistics.cast_match_stats(statistics.expand_pivot_aggregates(state))
        .select("match_id", "result.*", *STATISTIC_COLUMNS, is_match.alias("is_match"))
        .drop(*FETCH_ORDER)
    )


def latest_standings(rows: DataFrame) -> DataFrame:
    """Return each team's latest standings row with a valid name, rank, matches played and points."""
    typed_rows = rows.select(
        *LEAGUE_SEASON,
        trimmed("team_name").alias("team_name"),
        *FETCH_ORDER,
        "fetched_at",
        ordinal("rank").alias("rank"),
        *(to_integer(column).alias(column) for column in ("matches_played", "points")),
    )
    return get_latest_per_key(typed_rows.dropna(), [*LEAGUE_SEASON, "team_name"]).drop(
        "pos"
    )


def daily_fetches(pages: DataFrame) -> DataFrame:
    """Count fetches, failures and bytes per UTC day and kind. Deduplication stores only page IDs."""
    epoch_days = F.floor(F.unix_seconds("fetched_at") / _SECONDS_PER_DAY)
    day = F.date_from_unix_date(epoch_days.cast("int"))
    size = F.coalesce(F.octet_length("html"), F.lit(0))
    return (
        pages.select("page_id", day.alias("day"), "kind", size.alias("size"))
        .dropDuplicates(["page_id"])
        .groupBy("day", "kind")
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(F.col("size") == 0).alias("failed"),
            F.sum("size").alias("html_bytes"),
        )
    )
