"""Load fetched pages into the typed match, standings and squad tables.

A malformed page or row never fails a load. Rejected rows are written to a quarantine table
alongside the target table, with the rejection reason and their raw text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.domain import LEAGUE_SEASON, STATS_URL
from touchline.functions.football import match_id_in_stats_url
from touchline.operators import results, squads, standings
from touchline.operators.cleaning import split_rejects
from touchline.operators.match_table import offset_batch_ids
from touchline.operators.skew import get_latest_per_key, store_and_measure
from touchline.runtime import materialize, resolve_output_dir
from touchline.sources.pages import extract_rows, explode_page_rows, parse_pages
from touchline.sources.season_table import SeasonTable
from touchline.sources.tables import read_table, write_table

PAGE_ORDER = ["page_id", "pos"]
_PAGE_ROW_COLUMNS = [*PAGE_ORDER, *LEAGUE_SEASON]


def ingest_match_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Load results and statistics pages into the match table, and return the table."""
    pages = read_table(spark, data_dir, "raw_pages")
    return load_matches(pages, resolve_output_dir(spark, out_dir), replace).read()


def ingest_standings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Load standings pages into the standings table, and return the table."""
    pages = read_table(spark, data_dir, "raw_pages")
    return load_standings(pages, resolve_output_dir(spark, out_dir), replace).read()


def ingest_squad_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load squad-value pages into the squad table, and return the table."""
    pages = read_table(spark, data_dir, "raw_pages")
    return load_squads(pages, resolve_output_dir(spark, out_dir)).read()


def load_matches(
    pages: DataFrame, out_dir: str, replace: bool = False, url_template: str = STATS_URL
) -> SeasonTable:
    """Append the matches from the latest fetch of each results page, with their statistics.

    New IDs continue from the existing ones. With `replace`, the loaded league-seasons are
    overwritten instead, which makes the load idempotent.
    """
    parsed = materialize(_parse_latest_pages(pages, ["results", "stats"]))
    match_id = match_id_in_stats_url(F.col("url"), url_template)
    stat_lines = explode_page_rows(parsed, "stats").withColumnRenamed(
        "page_id", "fetch_id"
    )
    result_rows = explode_page_rows(parsed, "results")
    validated = materialize(
        results.check_matches(result_rows, stat_lines.withColumn("match_id", match_id))
    )
    rejected = split_rejects(validated, [*_PAGE_ROW_COLUMNS, "match_id"]).rejected
    write_table(
        rejected, out_dir, "rejected_matches", "overwrite" if replace else "append"
    )

    table = SeasonTable(pages.sparkSession, out_dir, "match_stats")
    matches = results.number_matches(validated, ["url", "pos"])
    if replace:
        table.replace(matches)
    elif table.exists():
        table.append(offset_batch_ids(matches, table.read(around=validated)))
    else:
        table.append(matches)
    return table


def load_standings(
    pages: DataFrame, out_dir: str, replace: bool = False
) -> SeasonTable:
    """Append all fetched standings rows, or overwrite their league-seasons if `replace` is set."""
    typed = materialize(
        standings.cast_standings(extract_rows(pages, "standings", LEAGUE_SEASON))
    )
    accepted, rejected = split_rejects(typed, [*_PAGE_ROW_COLUMNS, "team_name"])
    write_table(
        rejected, out_dir, "rejected_standings", "overwrite" if replace else "append"
    )

    table = SeasonTable(pages.sparkSession, out_dir, "standings")
    if replace:
        table.replace(accepted)
    else:
        table.append(accepted)
    return table


def load_squads(pages: DataFrame, out_dir: str) -> SeasonTable:
    """Overwrite the squads of every fetched league-season.

    Uses the latest page per URL that contains a squad table, so a failed fetch overwrites nothing.
    """
    parsed = parse_pages(pages.filter(F.col("kind") == "values").drop("fetched_at"))
    snapshots = materialize(
        get_latest_per_key(parsed.filter(F.isnotnull("rows")), ["url"], ["page_id"])
    )
    typed = squads.normalize_squad_values(
        explode_page_rows(snapshots, "values").drop("url")
    )
    accepted, rejected = split_rejects(materialize(typed), [*_PAGE_ROW_COLUMNS, "team"])
    write_table(rejected, out_dir, "rejected_squad_values")

    table = SeasonTable(pages.sparkSession, out_dir, "squad_values")
    table.replace(accepted, seasons=snapshots)
    return table


def _parse_latest_pages(pages: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Parse the latest fetch of each URL, keeping only pages of the given `kinds`.

    The latest page IDs are found without scanning the HTML column. If there are too many to
    broadcast, older fetches are filtered out after parsing, which is cheaper than shuffling HTML.
    """
    latest_page_ids, can_broadcast = store_and_measure(
        pages.groupBy("url").agg(F.max("page_id").alias("page_id")).drop("url")
    )
    filtered_pages = pages.filter(F.col("kind").isin(*kinds)).drop("fetched_at")
    if can_broadcast:
        parsed = parse_pages(
            filtered_pages.join(F.broadcast(latest_page_ids), "page_id", "semi")
        )
    else:
        parsed = parse_pages(filtered_pages).join(latest_page_ids, "page_id", "semi")
    return parsed.dropDuplicates(["page_id"])
