"""Data quality reports."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.domain import CUTOFFS
from touchline.operators import audits, league_tables, profiling
from touchline.operators.skew import get_season_snapshot
from touchline.plans import inputs
from touchline.sources.tables import read_with_inferred_schema, read_table, list_tables


def validate_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored matches that would distort points or features, with the rules they violate."""
    return audits.find_rule_violations(read_table(spark, data_dir, "match_stats"))


def reconcile_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile computed and published standings.

    Differences reveal missing matches, point deductions and rank mismatches.
    """
    computed = league_tables.season_labels(inputs.load_stored_sides(spark, data_dir))
    return audits.reconcile_standings(
        computed, inputs.load_current_standings(spark, data_dir)
    )


def missing_return_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairings with no stored return fixture, which the crawler may have missed."""
    return audits.missing_return_fixtures(read_table(spark, data_dir, "match_stats"))


def zero_default_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much defaulting missing statistics to zero lowers their means."""
    return audits.measure_zero_default_bias(read_table(spark, data_dir, "match_stats"))


def cutoff_leakage_audit(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Count future matches that leak into each cutoff's features due to home-first ordering."""
    return audits.measure_cutoff_leakage(
        inputs.load_stored_sides(spark, data_dir), cutoffs
    )


def home_profile_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rank model training rows that combine multiple seasons with the same final points."""
    return audits.find_profile_collisions(read_table(spark, data_dir, "merged_matches"))


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each match statistic per season to detect drift between seasons."""
    return profiling.estimate_statistic_quantiles(
        read_table(spark, data_dir, "match_stats")
    )


def approx_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match and league counts per label to detect new or renamed labels."""
    return profiling.estimate_label_coverage(read_table(spark, data_dir, "stat_lines"))


def tiebreak_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams whose finish class changes if ties are broken by goal difference, not name."""
    records = league_tables.compute_season_records(
        inputs.load_stored_sides(spark, data_dir)
    )
    return audits.find_tiebreak_dependent_labels(records)


def zeroed_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count squad market values stored as zero because they are quoted in thousands."""
    return audits.count_zeroed_market_values(
        get_season_snapshot(read_table(spark, data_dir, "squad_value_rows"))
    )


def score_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matches whose score changed between fetches and whether points are affected."""
    return audits.score_revisions(read_table(spark, data_dir, "result_rows"))


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every table in `data_dir`: columns, types, row count and populated value counts."""

    def profile_table(table_name: str) -> DataFrame:
        column_stats = profiling.profile_columns(
            read_with_inferred_schema(spark, data_dir, table_name)
        )
        return column_stats.select(F.lit(table_name).alias("table_name"), "*")

    table_names = list_tables(spark, data_dir)
    if not table_names:
        raise FileNotFoundError(f"{data_dir} holds no table")
    return functools.reduce(DataFrame.union, map(profile_table, table_names))
