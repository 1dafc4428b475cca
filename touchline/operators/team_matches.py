"""Unpivot matches to one row per team and match, and number each team's matches.

Two orderings are supported. `home_first` puts all home matches before all away matches, each in
stored order; the models have always been trained on it. `stored` interleaves both in stored
order, which reflects what a team had actually played by a cutoff, provided that matches are
stored chronologically.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.domain import CUTOFFS, LEAGUE_SEASON, TEAM_SEASON, side_column
from touchline.functions.football import match_points
from touchline.operators.cleaning import nans_to_null
from touchline.operators.ordering import (
    top_n_per_group,
    add_running_sums,
    add_rolling_sum,
)

HOME_FIRST_ORDER = "home_first"
STORED_ORDER = "stored"

# Sort columns for each ordering; `is_home` sorts descending.
_SORT_COLUMNS_BY_ORDER = {
    HOME_FIRST_ORDER: ["is_home", "position"],
    STORED_ORDER: ["position", "is_home"],
}

_METRICS = ("score", "xg", "possession", "corners", "yellow_cards")


def team_matches(
    matches: DataFrame,
    position_col: str = "id",
    drop_null_teams: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each match into a home row and an away row, each with that side's `points`.

    Metrics present in the input become team and opponent columns (`xg`, `xg_against`).
    `position_col` defines the stored order and is output as `position`. Columns in `keep` pass
    through unchanged. Rows with a null team are dropped unless `drop_null_teams` is false.
    """
    source_columns = {
        "team": ("home_team", "away_team"),
        "opponent": ("away_team", "home_team"),
        "market_value_mil": (
            "home_market_value_total_mil_eur",
            "away_market_value_total_mil_eur",
        ),
        "avg_age": ("home_avg_age", "away_avg_age"),
    }
    for stem in _METRICS:
        home, away = side_column(stem, "home"), side_column(stem, "away")
        source_columns |= {stem: (home, away), f"{stem}_against": (away, home)}

    available_columns = set(matches.columns)
    side_exprs = [
        f"if(is_home = 1, {home}, {away}) as {name}"
        for name, (home, away) in source_columns.items()
        if home in available_columns
    ]
    sides = (
        nans_to_null(matches)
        .selectExpr("*", "explode(array(1, 0)) as is_home")
        .selectExpr(
            *LEAGUE_SEASON, *keep, f"{position_col} as position", "is_home", *side_exprs
        )
        .withColumn("points", match_points(F.col("score"), F.col("score_against")))
    )
    return sides.filter(F.isnotnull("team")) if drop_null_teams else sides


def xg_difference() -> Column:
    """Return the team's xG minus the opponent's xG, or null if either is null."""
    return F.col("xg") - F.col("xg_against")


def match_order(order: str) -> list[Column]:
    """Return the sort expressions for `HOME_FIRST_ORDER` or `STORED_ORDER`."""
    return [
        F.desc(name) if name == "is_home" else F.asc(name)
        for name in _SORT_COLUMNS_BY_ORDER[order]
    ]


def add_match_numbers(
    sides: DataFrame, order: str = HOME_FIRST_ORDER, **extra_sums: Column
) -> DataFrame:
    """Add a 1-based `match_no` per team-season and a running sum for each of `extra_sums`."""
    sums = {"match_no": F.lit(1), **extra_sums}
    numbered = add_running_sums(
        sides,
        TEAM_SEASON,
        _SORT_COLUMNS_BY_ORDER[order],
        sums,
        descending=["is_home"],
        position="position",
    )
    return numbered.withColumn("match_no", F.col("match_no").cast("int"))


def get_first_n_matches(
    sides: DataFrame, n: int, order: str = HOME_FIRST_ORDER
) -> DataFrame:
    """Return the first `n` matches of each team-season, with their `match_no`."""
    return top_n_per_group(sides, TEAM_SEASON, match_order(order), n, "match_no")


def get_matches_by_cutoff(
    sides: DataFrame, cutoffs: Sequence[int] = CUTOFFS, order: str = HOME_FIRST_ORDER
) -> DataFrame:
    """For each `cutoff`, return each team-season's matches with `match_no <= cutoff`."""
    return explode_cutoffs(get_first_n_matches(sides, max(cutoffs), order), cutoffs)


def explode_cutoffs(numbered: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Replicate each row for every `cutoff` where `match_no <= cutoff`."""
    exploded = numbered.withColumn("cutoff", F.explode(F.lit(sorted(set(cutoffs)))))
    return exploded.filter(F.col("match_no") <= F.col("cutoff"))


def add_running_points(sides: DataFrame, window_size: int = 5) -> DataFrame:
    """Add `match_no`, `running_points` and recent form, using the stored match order.

    Form is the rolling sum of points over the last `window_size` matches.
    """
    numbered = add_match_numbers(sides, STORED_ORDER, running_points=F.col("points"))
    return add_rolling_sum(
        numbered, TEAM_SEASON, "match_no", "points", window_size, f"form{window_size}"
    )
