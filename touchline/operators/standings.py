"""Parse published league standings and join them to matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.domain import FETCH_ORDER, LEAGUE_SEASON, SIDES
from touchline.functions.text import parse_goals, ordinal, to_integer
from touchline.operators.cleaning import cast_or_reject, trim_columns
from touchline.operators.skew import get_latest_per_key
from touchline.operators.team_lookup import join_team_lookup

RECORD_COLUMNS = ["matches_played", "wins", "draws", "losses"]
NUMERIC_COLUMNS = ["rank", *RECORD_COLUMNS, "goals", "goal_difference", "points"]
TYPED_COLUMNS = [
    "rank",
    "team_name",
    *RECORD_COLUMNS,
    "goals_for",
    "goals_against",
    "goal_difference",
    "points",
]
ENRICHMENT_COLUMNS = ["team_name", "rank", "goal_difference", "points"]


def cast_standings(df: DataFrame) -> DataFrame:
    """Cast raw standings values to integers. `reject_reason` names the first invalid column."""
    goals_for, goals_against = parse_goals("goals")
    casts = {
        "rank": {"rank": ordinal("rank")},
        "team_name": {"named": F.col("team_name")},
        **{column: {column: to_integer(column)} for column in RECORD_COLUMNS},
        "goals": {"goals_for": goals_for, "goals_against": goals_against},
        **{
            column: {column: to_integer(column)}
            for column in ("goal_difference", "points")
        },
    }
    typed = cast_or_reject(trim_columns(df, ["team_name"]), NUMERIC_COLUMNS, casts)
    id_columns = df.drop("team_name", *NUMERIC_COLUMNS).columns
    return typed.select(*id_columns, *TYPED_COLUMNS, "reject_reason", "raw_cells")


def get_current_standings(
    standings: DataFrame, order: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """Return the latest typed standings row per team-season, even if later fetches omit it."""
    latest = get_latest_per_key(standings, [*LEAGUE_SEASON, "team_name"], order)
    return latest.withColumn("team", F.col("team_name"))


def get_standings_column_mapping(side: str) -> dict[str, str]:
    """Map standings columns to their match column names for `side`, e.g. `rank_home`."""
    return {column: f"{column}_{side}" for column in ENRICHMENT_COLUMNS}


def join_standings(matches: DataFrame, standings: DataFrame) -> DataFrame:
    """Join the home and away teams' rows from `get_current_standings` to matches."""
    return join_team_lookup(
        matches, standings, {side: get_standings_column_mapping(side) for side in SIDES}
    )
