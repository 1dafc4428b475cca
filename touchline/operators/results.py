"""Validate scraped results and join them with statistic lines to build typed, numbered matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.domain import (
    FETCH_ORDER,
    LEAGUE_SEASON,
    MATCH_KEY,
    STATISTIC_COLUMNS,
    STATS_URL,
)
from touchline.functions.football import match_id_in_link, stats_url
from touchline.functions.text import to_integer, trimmed
from touchline.operators.cleaning import (
    filter_accepted_rows,
    first_reject_reason,
    with_columns_evaluated_once,
)
from touchline.operators.ordering import number_rows
from touchline.operators.skew import HotKeySalter
from touchline.operators.statistics import pivot_match_stats, cast_match_stats

TEAM_COLUMNS = ["home_team", "away_team"]
SCORE_COLUMNS = ["home_score", "away_score"]
RAW_RESULT_COLUMNS = [*TEAM_COLUMNS, *SCORE_COLUMNS, "link"]
MATCH_COLUMNS = [
    *MATCH_KEY,
    "match_id",
    *TEAM_COLUMNS,
    *SCORE_COLUMNS,
    *STATISTIC_COLUMNS,
]


def add_match_keys(results: DataFrame, url_template: str = STATS_URL) -> DataFrame:
    """Add `match_id`, extracted from each result's link, and the corresponding `stats_url`."""
    with_match_id = results.withColumn("match_id", match_id_in_link(trimmed("link")))
    return with_match_id.withColumn(
        "stats_url", stats_url(F.col("match_id"), url_template)
    )


def get_played_results(results: DataFrame) -> DataFrame:
    """Cast scores to integers and return results with both teams, both scores and a link."""
    parsed = with_columns_evaluated_once(
        results, {f"_{score}": to_integer(score) for score in SCORE_COLUMNS}
    )
    typed = parsed.withColumns({score: F.col(f"_{score}") for score in SCORE_COLUMNS})
    return typed.select(*results.columns).dropna(subset=RAW_RESULT_COLUMNS)


def validate_results(results: DataFrame) -> DataFrame:
    """Parse and validate scraped results, adding `match_id`.

    `reject_reason` is the first of `missing_field`, `bad_link` or `bad_score` that applies.
    """
    score_casts = {f"_{score}": to_integer(score) for score in SCORE_COLUMNS}
    parsed = with_columns_evaluated_once(
        results, {"match_id": match_id_in_link(trimmed("link")), **score_casts}
    )
    reject_reason = first_reject_reason(
        {
            "missing_field": F.greatest(*map(F.isnull, RAW_RESULT_COLUMNS)),
            "bad_link": F.isnull("match_id"),
            "bad_score": F.isnull("_home_score") | F.isnull("_away_score"),
        }
    )
    return parsed.select(
        *results.drop(*RAW_RESULT_COLUMNS).columns,
        "match_id",
        *(trimmed(team).alias(team) for team in TEAM_COLUMNS),
        *(F.col(f"_{score}").alias(score) for score in SCORE_COLUMNS),
        reject_reason.alias("reject_reason"),
        F.struct(*RAW_RESULT_COLUMNS).alias("raw_cells"),
    )


def get_valid_results(results: DataFrame) -> DataFrame:
    """Return the typed results that pass `validate_results`."""
    return filter_accepted_rows(validate_results(results))


def check_matches(results: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each result to the typed statistics of its match's latest fetch and flag invalid rows.

    In addition to the checks in `validate_results`, a match is rejected as `no_stats` if that
    fetch has no labelled line, or as `bad_stat` if a tracked statistic is malformed.
    """
    statistics = cast_match_stats(pivot_match_stats(lines)).select(
        "match_id",
        "has_labels",
        *STATISTIC_COLUMNS,
        F.col("raw_cells").alias("bad_statistics"),
    )
    validated = validate_results(results)
    reject_reason = F.coalesce(
        "reject_reason",
        first_reject_reason(
            {
                "no_stats": ~F.col("has_labels").eqNullSafe(True),
                "bad_stat": F.isnotnull("bad_statistics"),
            }
        ),
    )
    raw_cells = F.to_json(
        F.col("raw_cells").withField("statistics", F.col("bad_statistics"))
    )
    return (
        HotKeySalter(validated, ["match_id"])
        .join(validated, statistics, "left")
        .withColumn("reject_reason", reject_reason)
        .withColumn("raw_cells", F.when(F.isnotnull("reject_reason"), raw_cells))
        .drop("has_labels", "bad_statistics")
    )


def number_matches(validated: DataFrame, order: Sequence[str] = ("pos",)) -> DataFrame:
    """Return accepted matches in the match table schema, with a 1-based `id` per league-season."""
    numbered = number_rows(filter_accepted_rows(validated), LEAGUE_SEASON, order, "id")
    return numbered.select(*MATCH_COLUMNS)


def pending_stats_fetches(
    results: DataFrame,
    lines: DataFrame,
    stored: DataFrame,
    url_template: str = STATS_URL,
) -> DataFrame:
    """Return matches with a valid result that are not stored and have no labelled line yet."""
    listed_matches = (
        get_valid_results(results)
        .groupBy("match_id")
        .agg(
            F.max_by(F.struct(*LEAGUE_SEASON), F.struct(*FETCH_ORDER)).alias("listing"),
            F.min("fetched_at").alias("first_listed_at"),
        )
    )
    fetched_ids = lines.filter(F.isnotnull("label")).select("match_id")
    completed_ids = (
        fetched_ids.union(stored.select("match_id"))
        .filter(F.isnotnull("match_id"))
        .distinct()
    )
    return listed_matches.join(completed_ids, "match_id", "anti").select(
        "match_id",
        "listing.*",
        stats_url(F.col("match_id"), url_template).alias("stats_url"),
        "first_listed_at",
    )
