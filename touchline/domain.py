"""Constants and defaults shared by all jobs."""

from typing import NamedTuple

LEAGUE_SEASON = ["league", "season"]
TEAM_SEASON = ["league", "season", "team"]
MATCH_KEY = ["league", "season", "id"]
FETCH_ORDER = ["fetch_id", "pos"]
SIDES = ("home", "away")

# Seasons in the merged archive, in storage order.
ARCHIVE_SEASONS = ("2024/25", "2023/24", "2022/23", "2021/22")
TRAIN_SEASONS = ("2021/22", "2022/23", "2023/24")
TEST_SEASON = "2024/25"
RUNNING_SEASON = "2025/26"

# Match counts at which the in-season forecast is made.
CUTOFFS = (5, 10, 15, 20, 25, 30)

# Finish classes; a team's `target` is an index into this list.
FINISH_CLASSES = ("top5", "mid", "releg")

# URL template for a match's statistics page; `%s` is the match id.
STATS_URL = "https://scores.example/match/%s/#/stats/0"


class Statistic(NamedTuple):
    """A match statistic's page label, column prefix, data type and default value."""

    label: str
    stem: str
    data_type: str
    default: str


# Statistics to extract, identified by their Polish labels on the results site.
STATISTICS = (
    Statistic("Oczekiwane gole (xG)", "xg", "double", "0"),
    Statistic("Posiadanie piłki", "possession", "string", "0%"),
    Statistic("Strzały łącznie", "total_shots", "int", "0"),
    Statistic("Strzały na bramkę", "shots_on_target", "int", "0"),
    Statistic("Wielkie szanse", "big_chances", "int", "0"),
    Statistic("Rzuty rożne", "corners", "int", "0"),
    Statistic("Żółte kartki", "yellow_cards", "int", "0"),
)
STATISTIC_COLUMNS = [
    f"{statistic.stem}_{side}" for statistic in STATISTICS for side in SIDES
]
NUMERIC_STAT_PREFIXES = [
    "score",
    *(s.stem for s in STATISTICS if s.data_type != "string"),
]


def side_column(prefix: str, side: str) -> str:
    """Return the home or away column name for a statistic, e.g. `home_score` or `xg_home`."""
    return f"{side}_score" if prefix == "score" else f"{prefix}_{side}"
