"""Parse squad ages and market values and join them to matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.domain import FETCH_ORDER, SIDES, TEAM_SEASON
from touchline.functions.text import MONEY_UNITS, comma_decimal, money_millions, trimmed
from touchline.operators.aliases import apply_aliases
from touchline.operators.cleaning import filter_accepted_rows, cast_or_reject
from touchline.operators.skew import get_latest_per_key, get_season_snapshot
from touchline.operators.team_lookup import join_team_lookup

UNNAMED_TEAM = "UNKNOWN"
MONEY_COLUMNS = ["market_value_avg", "market_value_total"]
NUMERIC_COLUMNS = ["avg_age", *MONEY_COLUMNS]
SQUAD_COLUMNS = ["avg_age", "market_value_avg_mil_eur", "market_value_total_mil_eur"]


def clean_squad_names(df: DataFrame) -> DataFrame:
    """Trim `team`, defaulting to `UNNAMED_TEAM` where the source cell had no link."""
    return df.withColumn("team", F.coalesce(trimmed("team"), F.lit(UNNAMED_TEAM)))


def normalize_squad_values(
    df: DataFrame, units: dict[str, float] = MONEY_UNITS
) -> DataFrame:
    """Parse ages and market values as numbers. `reject_reason` names the first invalid column."""
    casts = {
        "avg_age": {"avg_age": comma_decimal("avg_age")},
        **{
            column: {f"{column}_mil_eur": money_millions(F.col(column), units)}
            for column in MONEY_COLUMNS
        },
    }
    return cast_or_reject(clean_squad_names(df), NUMERIC_COLUMNS, casts)


def deduplicate_squads(
    squads: DataFrame, order: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """Return the latest typed squad record for each team-season."""
    return get_latest_per_key(squads, TEAM_SEASON, order)


def get_current_squads(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one typed squad record per team from each league-season's latest fetch.

    `aliases` maps team names to the names used in the results.
    """
    valid_squads = filter_accepted_rows(normalize_squad_values(get_season_snapshot(df)))
    return deduplicate_squads(apply_aliases(valid_squads, aliases))


def get_squad_column_mapping(side: str) -> dict[str, str]:
    """Map squad columns to their match column names for `side`, e.g. `home_avg_age`."""
    return {column: f"{side}_{column}" for column in SQUAD_COLUMNS}


def join_squad_values(matches: DataFrame, squads: DataFrame) -> DataFrame:
    """Join home and away squad values to matches. `squads` must have one row per team-season."""
    return join_team_lookup(
        matches, squads, {side: get_squad_column_mapping(side) for side in SIDES}
    )
