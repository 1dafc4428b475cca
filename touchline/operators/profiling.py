"""Data profiling: table coverage and value distributions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.domain import (
    LEAGUE_SEASON,
    NUMERIC_STAT_PREFIXES,
    SIDES,
    TEAM_SEASON,
    side_column,
)
from touchline.functions.text import trimmed
from touchline.operators.cleaning import nans_to_null
from touchline.operators.skew import broadcast_or_salted_join
from touchline.operators.team_matches import xg_difference
from touchline.runtime import materialize, get_shuffle_partitions

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Minimum team count and value range (max - min) required to compute a correlation.
_MIN_TEAMS = 3
_MIN_SPAN = 1e-9


def compute_coverage_counts(team_matches: DataFrame) -> DataFrame:
    """Count team-matches per team-season, per league-season and overall.

    Rows with a null team get no output row, but count toward the league-season and overall totals.
    """
    team_counts = materialize(
        team_matches.groupBy(*TEAM_SEASON).agg(
            F.count("*").alias("team_rows"), F.sum("is_home").alias("home_rows")
        )
    )
    season_counts = team_counts.groupBy(*LEAGUE_SEASON).agg(
        F.sum("team_rows").alias("season_rows")
    )
    salt = F.pmod(
        F.xxhash64("team"), F.lit(get_shuffle_partitions(team_matches.sparkSession))
    )
    joined_df = broadcast_or_salted_join(
        team_counts.filter(F.isnotnull("team")), season_counts, LEAGUE_SEASON, salt
    )
    return joined_df.withColumn(
        "total_rows", team_counts.agg(F.sum("team_rows")).scalar()
    )


def compute_points_correlations(team_matches: DataFrame) -> DataFrame:
    """Compute Pearson's r of points with squad value, age and xG difference per league-season."""
    features = {
        "value": F.col("market_value_mil"),
        "age": F.col("avg_age"),
        "xg_diff": xg_difference(),
    }

    def correlate(name: str) -> Column:
        feature = F.col(name)
        points = F.when(feature.isNotNull(), F.col("points"))
        span = F.least(F.max(feature) - F.min(feature), F.max(points) - F.min(points))
        r = F.try_divide(
            F.covar_pop(feature, points), F.stddev_pop(feature) * F.stddev_pop(points)
        )
        return F.when((F.count(feature) >= _MIN_TEAMS) & (span >= _MIN_SPAN), r)

    teams = team_matches.groupBy(*TEAM_SEASON).agg(
        F.sum("points").cast("double").alias("points"),
        *(F.avg(feature).alias(name) for name, feature in features.items()),
    )
    return teams.groupBy(*LEAGUE_SEASON).agg(
        F.count("*").alias("teams"),
        *(correlate(name).alias(f"{name}_corr") for name in features),
    )


def estimate_statistic_quantiles(
    matches: DataFrame, quantiles: Mapping[str, float] = QUANTILES, accuracy: int = 1000
) -> DataFrame:
    """Estimate each statistic's quantiles per season, with a rank error of 1 / `accuracy`."""
    stat_structs = [
        F.struct(
            F.lit(prefix).alias("statistic"),
            F.col(side_column(prefix, side)).cast("double").alias("value"),
        )
        for prefix in NUMERIC_STAT_PREFIXES
        for side in SIDES
    ]
    estimates = F.percentile_approx("value", list(quantiles.values()), accuracy)
    return (
        matches.select("season", F.inline(F.array(*stat_structs)))
        .dropna(subset="value")
        .groupBy("season", "statistic")
        .agg(
            F.count("*").alias("observations"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def estimate_label_coverage(stats_df: DataFrame, precision: int = 14) -> DataFrame:
    """Return first and last fetch times and approximate match and league counts per stat label.

    The distinct counts come from HyperLogLog sketches with 2 ** `precision` buckets. They are
    nearly exact for rare labels; for common ones the default has a standard error of 0.8%.
    """

    def estimate_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(column), precision))

    return (
        stats_df.filter(F.isnotnull("label"))
        .groupBy(trimmed("label").alias("label"))
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            estimate_distinct("match_id").alias("matches"),
            estimate_distinct("league").alias("leagues"),
        )
    )


def summarize_extraction_health(parsed_pages: DataFrame) -> DataFrame:
    """Classify each URL's latest fetch as `failed`, `blank` or `usable`, and count each status.

    `parsed_pages` must have a `failed` flag. Statistics blocks without a label are not counted.
    """
    labelled_rows = F.filter("rows", lambda cells: cells[0].isNotNull())
    element_count = F.array_size(
        F.when(F.col("kind") == "stats", labelled_rows).otherwise(F.col("rows"))
    )
    keys = [*LEAGUE_SEASON, "kind"]
    url_stats = (
        parsed_pages.select(
            *keys,
            "url",
            "page_id",
            "failed",
            F.coalesce(element_count, F.lit(0)).alias("elements"),
        )
        .distinct()
        .groupBy(*keys, "url")
        .agg(
            F.count("*").alias("pages"),
            F.max_by("failed", "page_id").alias("has_failed"),
            F.max_by("elements", "page_id").alias("elements"),
        )
    )
    has_failed = F.col("has_failed")
    is_usable = F.col("elements") > 0
    return url_stats.groupBy(*keys).agg(
        F.sum("pages").alias("fetches"),
        F.count("*").alias("urls"),
        F.count_if(has_failed).alias("failed"),
        F.count_if(~has_failed & ~is_usable).alias("blank"),
        F.count_if(is_usable).alias("usable"),
        F.sum("elements").alias("row_elements"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, row count and non-null count (`filled`).

    NaN is treated as null.
    """
    column_profiles = [
        F.struct(
            F.lit(position).alias("place"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("rows"),
            F.count(name).alias("filled"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    return (
        nans_to_null(df)
        .agg(F.array(*column_profiles).alias("lines"))
        .select(F.inline("lines"))
    )
