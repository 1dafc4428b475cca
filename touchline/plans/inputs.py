"""Input loaders shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import archive, results, squads, standings
from touchline.operators.cleaning import filter_accepted_rows
from touchline.operators.skew import get_season_snapshot
from touchline.operators.team_matches import team_matches
from touchline.sources.tables import read_table


def load_stored_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the match table, unpivoted to one row per team and match."""
    return team_matches(read_table(spark, data_dir, "match_stats"))


def scan_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the merged archive, cleaned and with seasons assigned."""
    return archive.load_archive(
        read_table(spark, data_dir, "merged_matches", optional=["season"])
    )


def archive_sides(
    spark: SparkSession, data_dir: str, named_only: bool = True
) -> DataFrame:
    """Load archive rows with a non-null season, unpivoted to one row per team and match."""
    season_matches = scan_matches(spark, data_dir).filter(F.isnotnull("season"))
    return team_matches(season_matches, "seq", named_only)


def estimate_side_count(spark: SparkSession, data_dir: str) -> int:
    """Return an upper bound on the archive's team-match count without reading any columns."""
    return 2 * read_table(spark, data_dir, "merged_matches").count()


def load_scraped_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each league-season's latest results with their statistics, including rejected rows."""
    result_rows = get_season_snapshot(read_table(spark, data_dir, "result_rows"))
    return results.check_matches(result_rows, read_table(spark, data_dir, "stat_lines"))


def load_current_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each team-season's squad, with team names mapped to those used in the results."""
    rows = read_table(spark, data_dir, "squad_value_rows")
    return squads.get_current_squads(rows, read_table(spark, data_dir, "team_aliases"))


def load_current_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid published standings row for each team-season."""
    typed = standings.cast_standings(read_table(spark, data_dir, "standings_rows"))
    return standings.get_current_standings(filter_accepted_rows(typed))
