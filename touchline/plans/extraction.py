"""Extract raw text rows from fetched HTML pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.domain import LEAGUE_SEASON
from touchline.operators import profiling, results, squads
from touchline.sources.pages import extract_rows, parse_pages
from touchline.sources.tables import read_table


def extract_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the teams, scores and link of each played match from all fetched results pages."""
    result_rows = extract_rows(
        read_table(spark, data_dir, "raw_pages"), "results", LEAGUE_SEASON
    )
    return results.get_played_results(result_rows)


def extract_stat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each block's label and values from all statistics pages, even if incomplete."""
    return extract_rows(read_table(spark, data_dir, "raw_pages"), "stats", ["url"])


def extract_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rows of all fetched standings pages as strings."""
    return extract_rows(
        read_table(spark, data_dir, "raw_pages"), "standings", LEAGUE_SEASON
    )


def extract_squad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract team, age and market values from all fetched squad pages as strings."""
    rows = extract_rows(
        read_table(spark, data_dir, "raw_pages"), "values", LEAGUE_SEASON
    )
    return squads.clean_squad_names(rows)


def page_extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, blank and usable pages to detect fetch failures and layout changes."""
    pages = read_table(spark, data_dir, "raw_pages").drop("fetched_at")
    return profiling.summarize_extraction_health(
        parse_pages(pages.withColumn("failed", F.isnull("html")))
    )
