"""End-to-end pipeline from fetched pages to the pre-season forecast."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.models import finish
from touchline.models.boosting import BoostingSettings
from touchline.models.splits import SeasonSplit, season_holdout
from touchline.operators import squads, standings
from touchline.operators.features import PRESEASON_FEATURES, build_preseason_features
from touchline.plans import ingest, inputs
from touchline.plans.ingest import PAGE_ORDER
from touchline.plans.merging import write_archive
from touchline.runtime import materialize, resolve_output_dir, run_concurrently
from touchline.sources.files import list_dir, mark
from touchline.sources.season_table import SeasonTable
from touchline.sources.tables import read_table, write_table

logger = logging.getLogger(__name__)


def pages_to_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seasons: SeasonSplit = SeasonSplit(),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Ingest raw pages into tables, merge the tables and forecast the test season.

    Each stage overwrites its output and writes a completion marker to `<out_dir>/finished`.
    Rerunning after an interruption skips completed stages. Use a new `out_dir` for new pages.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    pages = read_table(spark, data_dir, "raw_pages")
    completed_stages = set(list_dir(spark, f"{out_dir}/finished"))

    def run_stage(name: str, func: Callable, *args, **kwargs) -> None:
        if name in completed_stages:
            logger.info("stage %s is finished already", name)
        else:
            func(*args, **kwargs)
            mark(spark, f"{out_dir}/finished/{name}")

    run_concurrently(
        spark,
        lambda: run_stage("matches", ingest.load_matches, pages, out_dir, replace=True),
        lambda: run_stage(
            "standings", ingest.load_standings, pages, out_dir, replace=True
        ),
        lambda: run_stage("squads", ingest.load_squads, pages, out_dir),
    )
    run_stage("merge", _run_merge_stage, spark, out_dir)
    run_stage("forecast", _run_forecast_stage, spark, out_dir, seasons, settings)
    return read_table(spark, out_dir, "season_forecast")


def _run_merge_stage(spark: SparkSession, folder: str) -> None:
    """Merge matches, squad values and standings into the archive.

    The merge scans its inputs several times, so they are materialized to avoid rereading many
    small files.
    """

    def materialize_table(name: str) -> DataFrame:
        return materialize(SeasonTable(spark, folder, name).read())

    table_names = ("match_stats", "squad_values", "standings")
    matches_df, squads_df, standings_df = run_concurrently(
        spark, *(partial(materialize_table, name) for name in table_names)
    )
    write_archive(
        matches_df,
        squads.deduplicate_squads(squads_df, PAGE_ORDER),
        standings.get_current_standings(standings_df, PAGE_ORDER),
        folder,
    )


def _run_forecast_stage(
    spark: SparkSession, folder: str, seasons: SeasonSplit, settings: BoostingSettings
) -> None:
    sides = inputs.archive_sides(spark, folder)
    examples = season_holdout(
        build_preseason_features(sides, inputs.estimate_side_count(spark, folder)),
        seasons,
    )
    forecast = finish.forecast_finish(
        examples, PRESEASON_FEATURES, settings=settings
    ).select(
        *("league", "team", "matches", "points_total", "rank", "target", "prediction"),
        *finish.PROBABILITY_COLUMNS,
    )
    write_table(forecast, folder, "season_forecast")
