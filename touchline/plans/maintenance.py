"""Incrementally update stored tables as new fetches arrive.

Jobs that modify a table operate on the copy in `out_dir`. If it does not exist yet, it is first
initialised from the input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.domain import LEAGUE_SEASON, MATCH_KEY
from touchline.operators import league_tables, match_table, results, squads
from touchline.operators.cleaning import filter_accepted_rows
from touchline.operators.skew import (
    chunk_id,
    filter_newer_fetches,
    get_season_snapshot,
    broadcast_or_salted_join,
)
from touchline.operators.team_matches import team_matches
from touchline.plans import inputs
from touchline.plans.resumable_load import ResumableLoader
from touchline.runtime import materialize, resolve_output_dir, run_concurrently
from touchline.sources.season_table import SeasonTable
from touchline.sources.tables import read_table, write_table


def append_match_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the scraped matches without deduplicating, continuing each season's ID sequence.

    Returns the match table with an `appended` flag marking the new rows.
    """
    scraped = materialize(inputs.load_scraped_matches(spark, data_dir))
    table, existing = _open_match_table(spark, data_dir, out_dir, around=scraped)
    batch = materialize(
        match_table.offset_batch_ids(results.number_matches(scraped), existing)
    )
    table.append(batch)

    # New IDs exceed all existing ones, so each league-season's minimum new ID marks the boundary.
    min_new_ids = batch.groupBy(*LEAGUE_SEASON).agg(F.min("id").alias("_first_id"))
    current = table.read()
    joined = broadcast_or_salted_join(
        current, min_new_ids, LEAGUE_SEASON, chunk_id(current, "id"), "left"
    )
    is_new = F.coalesce(F.col("id") >= F.col("_first_id"), F.lit(False))
    return joined.select(*current.columns, is_new.alias("appended"))


def upsert_match_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update changed scores and insert new matches, rewriting only the affected league-seasons.

    Returns the teams and scores of the match table, with the `action` taken on each row.
    """
    result_rows = read_table(spark, data_dir, "result_rows")
    table, existing = _open_match_table(spark, data_dir, out_dir, around=result_rows)
    changes, changed_seasons = match_table.merge_scores(existing, result_rows)
    table.replace(changed_seasons)
    return (
        table.read()
        .select(*MATCH_KEY, "match_id", *results.TEAM_COLUMNS, *results.SCORE_COLUMNS)
        .join(changes.select(*MATCH_KEY, "action"), MATCH_KEY, "left")
        .fillna({"action": "unchanged"})
    )


def refresh_changed_seasons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute the stored points table for the league-seasons with new or corrected results.

    Changes are detected by comparing results with the match table, so this job must run before
    `upsert_match_scores` applies the same results. Returns the points table with a `refreshed`
    flag marking the teams in the rewritten league-seasons.
    """

    def build_points_table(matches: DataFrame) -> DataFrame:
        points = league_tables.season_points(team_matches(matches)).drop("matches")
        return league_tables.add_season_rank(points)

    existing = read_table(spark, data_dir, "match_stats")
    existing = existing.select(
        *MATCH_KEY, "match_id", *results.TEAM_COLUMNS, *results.SCORE_COLUMNS
    )
    table = SeasonTable(spark, resolve_output_dir(spark, out_dir), "season_points")

    def create_table_if_missing() -> None:
        if not table.exists():
            table.append(build_points_table(existing))

    def merge_results() -> match_table.ScoreMergeResult:
        return match_table.merge_scores(
            existing, read_table(spark, data_dir, "result_rows")
        )

    _, (changes, changed_seasons) = run_concurrently(
        spark, create_table_if_missing, merge_results
    )
    table.replace(build_points_table(changed_seasons))

    current = table.read()
    refreshed = changes.select(
        *LEAGUE_SEASON, F.lit(True).alias("refreshed")
    ).distinct()
    flagged = broadcast_or_salted_join(
        current, refreshed, LEAGUE_SEASON, chunk_id(current, "rank"), "left"
    )
    return flagged.fillna({"refreshed": False})


def replace_season_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite league-seasons that have a newer squad snapshot, and return the current squads.

    Snapshots are stored with their rejected rows, so even an entirely invalid snapshot prevents
    older fetches from being loaded.
    """
    squad_rows = read_table(spark, data_dir, "squad_value_rows").drop("fetched_at")
    table = SeasonTable(spark, resolve_output_dir(spark, out_dir), "squad_snapshots")
    if table.exists():
        existing = table.read(around=squad_rows)
    else:
        existing = materialize(
            squads.normalize_squad_values(get_season_snapshot(squad_rows, F.min))
        )
        table.append(existing)
    new_snapshots = get_season_snapshot(filter_newer_fetches(squad_rows, existing))
    table.replace(materialize(squads.normalize_squad_values(new_snapshots)))
    return filter_accepted_rows(table.read())


def resume_match_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, waves: int = 2
) -> DataFrame:
    """Load scraped matches, stop after the first batch, resume, and return the ledger audit."""
    out_dir = resolve_output_dir(spark, out_dir)
    result_rows = read_table(spark, data_dir, "result_rows")
    stat_lines = read_table(spark, data_dir, "stat_lines")
    ResumableLoader(spark, out_dir, waves).run(result_rows, stat_lines, stop_after=1)
    resumed_loader = ResumableLoader(spark, out_dir, waves)
    resumed_loader.run(result_rows, stat_lines)
    return resumed_loader.audit()


def pending_stats_fetches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the list of statistics pages still to fetch, so an interrupted crawl can resume."""
    table_names = ("result_rows", "stat_lines", "match_stats")
    pending = results.pending_stats_fetches(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
    return write_table(
        pending, resolve_output_dir(spark, out_dir), "pending_stats_fetches"
    )


def drop_rerun_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the match table without the duplicates that reruns inserted under new IDs.

    Returns the deduplicated rows, each with its original row count in `copies`.
    """
    existing = read_table(spark, data_dir, "match_stats")
    deduplicated = materialize(match_table.drop_rerun_duplicates(existing))
    table = SeasonTable(spark, resolve_output_dir(spark, out_dir), "match_stats")
    table.replace(deduplicated.drop("copies"))
    return deduplicated


def _open_match_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, around: DataFrame
) -> tuple[SeasonTable, DataFrame]:
    """Open the match table in `out_dir`, initialising it from the input table if it is missing.

    Returns the table and its rows for at least the league-seasons present in `around`.
    """
    table = SeasonTable(spark, resolve_output_dir(spark, out_dir), "match_stats")
    if table.exists():
        return table, table.read(around)
    initial_rows = read_table(spark, data_dir, "match_stats")
    table.append(initial_rows)
    return table, initial_rows
