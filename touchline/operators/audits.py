"""Data quality checks for issues that would distort standings, features or forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.domain import (
    CUTOFFS,
    LEAGUE_SEASON,
    MATCH_KEY,
    NUMERIC_STAT_PREFIXES,
    SIDES,
    STATISTICS,
    TEAM_SEASON,
    side_column,
)
from touchline.functions.football import finish_class, match_points
from touchline.functions.text import ALL_MONEY_UNITS, money_millions, percent
from touchline.operators.archive import segment_seasons
from touchline.operators.cleaning import (
    filter_accepted_rows,
    first_reject_reason,
    nans_to_null,
    normalize_percent,
    with_columns_evaluated_once,
)
from touchline.operators.features import PROFILE_KEY, filter_complete_home_matches
from touchline.operators.league_tables import add_season_rank
from touchline.operators.ordering import top_n_per_group, rank_rows
from touchline.operators.results import SCORE_COLUMNS, TEAM_COLUMNS, get_valid_results
from touchline.operators.squads import MONEY_COLUMNS, normalize_squad_values
from touchline.operators.team_matches import (
    HOME_FIRST_ORDER,
    STORED_ORDER,
    match_order,
    explode_cutoffs,
)


def find_rule_violations(matches: DataFrame) -> DataFrame:
    """Return one row per stored match and validation `rule` that it violates."""

    def has_invalid_shots(side: str) -> Column:
        total = F.col(f"total_shots_{side}")
        return (F.col(f"shots_on_target_{side}") > total) & (total != 0)

    def has_malformed_possession(side: str) -> Column:
        return F.isnotnull(f"possession_{side}") & F.isnull(f"_share_{side}")

    numeric_cols = [
        side_column(prefix, side) for prefix in NUMERIC_STAT_PREFIXES for side in SIDES
    ]
    total_possession = F.col("_share_home") + F.col("_share_away")
    rules = {
        "missing_team": F.isnull("home_team") | F.isnull("away_team"),
        "same_team": F.col("home_team") == F.col("away_team"),
        "missing_score": F.isnull("home_score") | F.isnull("away_score"),
        "negative_value": F.least(*numeric_cols) < 0,
        "shots": has_invalid_shots("home") | has_invalid_shots("away"),
        "possession": has_malformed_possession("home")
        | has_malformed_possession("away")
        | ((total_possession != 0) & (F.abs(total_possession - 100) > 0.001)),
    }
    violations = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return (
        matches.withColumns(
            {f"_share_{side}": percent(f"possession_{side}") for side in SIDES}
        )
        .select(*MATCH_KEY, F.explode(violations).alias("rule"))
        .filter(F.isnotnull("rule"))
    )


def reconcile_standings(
    computed_standings: DataFrame, published_standings: DataFrame
) -> DataFrame:
    """Compare computed and published standings; `status` reports the first mismatch."""
    computed_df = computed_standings.select(
        *TEAM_SEASON, "matches", "points_total", "rank"
    )
    published_df = published_standings.select(
        *TEAM_SEASON,
        F.col("matches_played").alias("published_matches"),
        F.col("points").alias("published_points"),
        F.col("rank").alias("published_rank"),
    )
    mismatch_reason = first_reject_reason(
        {
            "not_published": F.isnull("published_rank"),
            "no_matches": F.isnull("matches"),
            "matches_differ": F.col("matches") != F.col("published_matches"),
            "points_differ": F.col("points_total") != F.col("published_points"),
            "rank_differs": F.col("rank") != F.col("published_rank"),
        }
    )
    joined_df = computed_df.join(published_df, TEAM_SEASON, "full")
    return joined_df.withColumn("status", F.coalesce(mismatch_reason, F.lit("agrees")))


def missing_return_fixtures(matches: DataFrame) -> DataFrame:
    """Find missing matches whose reverse fixture (home and away swapped) is stored."""
    team_cols = ("home_team", "away_team")
    first_is_home = F.col("home_team") < F.col("away_team")
    pairings_df = (
        matches.filter(F.col("home_team") != F.col("away_team"))
        .groupBy(
            *LEAGUE_SEASON,
            F.least(*team_cols).alias("first"),
            F.greatest(*team_cols).alias("second"),
        )
        .agg(
            F.bool_or(first_is_home).alias("first_hosted"),
            F.bool_or(~first_is_home).alias("second_hosted"),
            F.min("id").alias("stored_id"),
        )
    )
    first = F.col("first")
    second = F.col("second")
    first_hosted = F.col("first_hosted")
    return pairings_df.filter(first_hosted != F.col("second_hosted")).select(
        *LEAGUE_SEASON,
        F.when(first_hosted, second).otherwise(first).alias("home_team"),
        F.when(first_hosted, first).otherwise(second).alias("away_team"),
        "stored_id",
    )


def measure_zero_default_bias(matches: DataFrame) -> DataFrame:
    """Compute each statistic's mean per match, with and without matches where both sides are 0."""

    def summarize_statistic(prefix: str) -> Column:
        home, away = (F.col(f"{prefix}_{side}").cast("double") for side in SIDES)
        both_zero = (home == 0) & (away == 0)
        return F.struct(
            F.lit(prefix).alias("statistic"),
            F.count(home + away).alias("matches"),
            F.count_if(both_zero).alias("zero_pairs"),
            F.avg(home + away).alias("mean_stored"),
            F.avg(F.when(~both_zero, home + away)).alias("mean_without_zeros"),
        )

    cleaned_df = normalize_percent(
        nans_to_null(matches), ["possession_home", "possession_away"]
    )
    summaries = F.array(
        *(summarize_statistic(statistic.stem) for statistic in STATISTICS)
    ).alias("lines")
    return (
        cleaned_df.groupBy(*LEAGUE_SEASON)
        .agg(summaries)
        .select(*LEAGUE_SEASON, F.inline("lines"))
    )


def measure_cutoff_leakage(
    team_matches: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Count the matches that fall within a cutoff only because home matches are numbered first."""
    # Safe to prefilter: in either order, a team's first N matches are among its first N per venue.
    candidates_df = top_n_per_group(
        team_matches, [*TEAM_SEASON, "is_home"], ["position"], max(cutoffs), "_at_venue"
    )
    team_window = Window.partitionBy(*TEAM_SEASON)
    numbered_df = candidates_df.withColumns(
        {
            "match_no": F.row_number().over(
                team_window.orderBy(*match_order(HOME_FIRST_ORDER))
            ),
            "stored_no": F.row_number().over(
                team_window.orderBy(*match_order(STORED_ORDER))
            ),
        }
    )
    is_leaked = F.col("stored_no") > F.col("cutoff")
    per_team_df = (
        explode_cutoffs(numbered_df, cutoffs)
        .groupBy(*TEAM_SEASON, "cutoff")
        .agg(
            F.count("*").alias("used"),
            F.count_if(is_leaked).alias("leaked"),
            F.sum(F.when(is_leaked, F.col("points")).otherwise(0)).alias(
                "leaked_points"
            ),
        )
    )
    return per_team_df.groupBy(*LEAGUE_SEASON, "cutoff").agg(
        *(
            F.sum(column).alias(column)
            for column in ("used", "leaked", "leaked_points")
        ),
        F.count_if(per_team_df["leaked"] > 0).alias("teams_affected"),
    )


def find_profile_collisions(archive: DataFrame) -> DataFrame:
    """Find home profiles that merge several seasons because a team finished on equal points."""
    return (
        filter_complete_home_matches(segment_seasons(archive))
        .groupBy(*PROFILE_KEY)
        .agg(
            F.count_distinct("block").alias("seasons"),
            F.count("*").alias("matches"),
            F.min("rank_home").alias("best_rank"),
            F.max("rank_home").alias("worst_rank"),
        )
        .filter(F.col("seasons") > 1)
    )


def find_tiebreak_dependent_labels(records: DataFrame) -> DataFrame:
    """Find teams whose finish class depends on breaking ties by team name.

    Labels break ties on points by team name. Leagues use goal difference and then goals scored,
    which gives `sporting_rank` and `sporting_target`.
    """
    ranking_cols = ["points_total", "goal_difference", "goals_for"]
    teams_df = records.withColumn(
        "goal_difference", F.col("goals_for") - F.col("goals_against")
    )
    label_ranks_df = add_season_rank(teams_df.select(*TEAM_SEASON, *ranking_cols))
    ranked_df = rank_rows(
        label_ranks_df,
        LEAGUE_SEASON,
        [*ranking_cols, "team"],
        "place",
        descending=ranking_cols,
    )
    return ranked_df.select(
        *TEAM_SEASON,
        "points_total",
        "rank",
        finish_class(F.col("rank")).alias("target"),
        F.col("place").cast("int").alias("sporting_rank"),
        finish_class(F.col("place")).alias("sporting_target"),
    ).filter(F.col("target") != F.col("sporting_target"))


def count_zeroed_market_values(snapshots: DataFrame) -> DataFrame:
    """Count squad values quoted in thousands and so stored as 0, per league-season and column.

    Rows with any unparseable value are rejected and never stored, so they are excluded.
    """
    raw_df = snapshots.withColumn("texts", F.struct(*MONEY_COLUMNS))
    accepted_df = filter_accepted_rows(normalize_squad_values(raw_df)).select(
        *LEAGUE_SEASON, "texts.*"
    )
    unpivoted_df = accepted_df.unpivot(LEAGUE_SEASON, MONEY_COLUMNS, "cell", "text")
    text = F.col("text")
    parsed_df = with_columns_evaluated_once(
        unpivoted_df,
        {
            "stored": money_millions(text),
            "meant": money_millions(text, ALL_MONEY_UNITS),
        },
    )
    is_zeroed = (F.col("stored") == 0) & (F.col("meant") > 0)
    return parsed_df.groupBy(*LEAGUE_SEASON, "cell").agg(
        F.count("stored").alias("squads"),
        F.count_if(is_zeroed).alias("zeroed"),
        F.sum(F.when(is_zeroed, F.col("meant")).otherwise(0.0)).alias("lost_mil_eur"),
    )


def score_revisions(results: DataFrame) -> DataFrame:
    """Find matches whose score changed between fetches, even if it was later reverted.

    Matches are keyed by id and teams, because malformed links share an id. Within a fetch, the
    score comes from the match's last valid row. Returns the first and the latest score, the
    number of `fetches`, and whether any two of the scores give different points.
    """
    match_key = [*LEAGUE_SEASON, "match_id", *TEAM_COLUMNS]
    score = F.col("score")
    points = match_points(score["home_score"], score["away_score"])
    return (
        get_valid_results(results)
        .groupBy(*match_key, "fetch_id")
        .agg(F.max_by(F.struct(*SCORE_COLUMNS), "pos").alias("score"))
        .groupBy(*match_key)
        .agg(
            F.min_by(score, "fetch_id").alias("first"),
            F.max_by(score, "fetch_id").alias("last"),
            F.count("*").alias("fetches"),
            (F.min(score) != F.max(score)).alias("is_revised"),
            (F.min(points) != F.max(points)).alias("changes_points"),
        )
        .filter("is_revised")
        .select(
            *match_key,
            *(F.col(f"first.{name}").alias(f"first_{name}") for name in SCORE_COLUMNS),
            *("last.*", "fetches", "changes_points"),
        )
    )
