"""Parse scraped text feeds into typed columns and clean legacy exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.domain import FETCH_ORDER, LEAGUE_SEASON, STATISTIC_COLUMNS
from touchline.operators import cleaning, results, squads, standings, statistics
from touchline.operators.features import PROFILE_INPUTS
from touchline.plans import inputs
from touchline.runtime import materialize, resolve_output_dir
from touchline.sources.tables import (
    read_with_inferred_schema,
    read_table,
    write_partitioned,
    write_table,
)


def match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each listed match's ID and statistics page URL from its link."""
    listed_matches = read_table(spark, data_dir, "result_rows").select(
        *FETCH_ORDER, *LEAGUE_SEASON, "link"
    )
    return results.add_match_keys(listed_matches.distinct()).drop("link")


def filter_stat_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct statistic lines that have a tracked label and both values."""
    tracked_lines = statistics.filter_stat_labels(
        read_table(spark, data_dir, "stat_lines")
    )
    return tracked_lines.select(
        *FETCH_ORDER, "match_id", "statistic", *statistics.VALUE_COLUMNS
    ).distinct()


def pivot_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each match's latest fetch into one wide row of strings."""
    pivoted = statistics.pivot_match_stats(read_table(spark, data_dir, "stat_lines"))
    return pivoted.select("match_id", "fetch_id", *STATISTIC_COLUMNS)


def type_match_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast each fetch's statistics, defaulting missing values and rejecting malformed fetches."""
    pivoted = statistics.pivot_match_stats(
        read_table(spark, data_dir, "stat_lines"), every_fetch=True
    )
    typed = statistics.cast_match_stats(pivoted).select(
        "fetch_id",
        "match_id",
        *STATISTIC_COLUMNS,
        "defaulted",
        "reject_reason",
        "raw_cells"
    )
    return _write_by_outcome(typed, out_dir, "typed_match_stats")


def type_standings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast published standings values to integers, flagging rows that fail to parse."""
    raw_standings = (
        read_table(spark, data_dir, "standings_rows").drop("fetched_at").distinct()
    )
    return _write_by_outcome(
        standings.cast_standings(raw_standings), out_dir, "typed_standings"
    )


def normalize_squad_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse squad ages and market values as numbers, flagging rows that fail to parse."""
    raw_squads = (
        read_table(spark, data_dir, "squad_value_rows").drop("fetched_at").distinct()
    )
    return _write_by_outcome(
        squads.normalize_squad_values(raw_squads), out_dir, "typed_squad_values"
    )


def join_results_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest results with their statistic lines to build typed, numbered matches."""
    return results.number_matches(
        materialize(inputs.load_scraped_matches(spark, data_dir))
    )


def match_load_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected matches with their raw values and return their keys and reasons."""
    id_columns = [*FETCH_ORDER, *LEAGUE_SEASON, "match_id"]
    rejected = cleaning.split_rejects(
        inputs.load_scraped_matches(spark, data_dir), id_columns
    ).rejected
    written = write_table(
        rejected, resolve_output_dir(spark, out_dir), "rejected_results"
    )
    return written.drop("raw_cells").withColumnRenamed("reject_reason", "reason")


def normalize_percent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect percentage string columns in the legacy export and parse them as numbers."""
    return cleaning.unpivot_percent_columns(
        read_with_inferred_schema(spark, data_dir, "legacy_matches"), ["row_id"]
    )


def harmonize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy match export with standardized column names."""
    passthrough_columns = ["row_id", *LEAGUE_SEASON, *results.TEAM_COLUMNS]
    return cleaning.harmonize_columns(
        read_with_inferred_schema(spark, data_dir, "legacy_matches"),
        passthrough_columns,
    )


def drop_incomplete_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop archive rows that are missing any of the nine rank model inputs."""
    archive = read_table(spark, data_dir, "merged_matches")
    model_inputs = archive.select("seq", "league", "team_name_home", *PROFILE_INPUTS)
    return cleaning.drop_incomplete(model_inputs, PROFILE_INPUTS)


def _write_by_outcome(
    validated: DataFrame, out_dir: str | None, name: str
) -> DataFrame:
    """Write the `outcome=accepted` and `outcome=rejected` partitions and return all rows."""
    outcome = F.when(F.isnull("reject_reason"), "accepted").otherwise("rejected")
    resolved_dir = resolve_output_dir(validated.sparkSession, out_dir)
    written = write_partitioned(
        validated.withColumn("outcome", outcome), resolved_dir, name, "outcome"
    )
    return written.drop("outcome", "raw_cells")
