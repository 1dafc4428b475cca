"""Team figures from a stream of the match table, whose files may be replaced.

Correcting a score rewrites a league-season, so its matches arrive again in a new file. Running
totals would count them twice. Each file is therefore summarised on its own, and a team's figures
are put together from the files that still exist. A file arrives whole in one batch, so this needs
no streaming state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.domain import TEAM_SEASON
from touchline.operators.features import FORM_SIZES
from touchline.operators.league_tables import add_season_rank
from touchline.operators.ordering import top_n_per_group
from touchline.operators.team_matches import team_matches, xg_difference
from touchline.streaming.sources import FILE_ID_COLUMN

SUMMARY_KEY = [*TEAM_SEASON, FILE_ID_COLUMN]


def league_points(matches: DataFrame) -> DataFrame:
    """Each team-season's matches, points and goal difference in each file."""
    margin = F.coalesce(F.col("score").cast("long") - F.col("score_against"), F.lit(0))
    return (
        team_matches(matches, keep=[FILE_ID_COLUMN])
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.count("*").alias("matches"),
            F.sum("points").alias("points_total"),
            F.sum(margin).alias("goal_difference"),
        )
    )


def build_current_table(stored: DataFrame) -> DataFrame:
    """The ranked league tables, from the rows of `league_points`."""
    totals = (
        F.sum(name).alias(name)
        for name in ("matches", "points_total", "goal_difference")
    )
    return add_season_rank(stored.groupBy(*TEAM_SEASON).agg(*totals))


def recent_form(matches: DataFrame) -> DataFrame:
    """Each team-season's match count, xG sums and ten most `recent` matches in each file."""
    sides = team_matches(matches, keep=[FILE_ID_COLUMN])
    totals = sides.groupBy(*SUMMARY_KEY).agg(
        F.count("*").alias("matches"),
        F.count(xg_difference()).alias("xg_matches"),
        F.sum(xg_difference()).alias("xg_total"),
    )
    recent = F.collect_list(F.struct("position", "is_home", "points")).alias("recent")
    return totals.join(
        _get_recent_matches(sides, SUMMARY_KEY).groupBy(*SUMMARY_KEY).agg(recent),
        SUMMARY_KEY,
    )


def compute_current_form(stored: DataFrame) -> DataFrame:
    """Each team-season's form and mean xG difference, from the rows of `recent_form`."""
    totals = stored.groupBy(*TEAM_SEASON).agg(
        F.sum("matches").alias("matches"),
        F.try_divide(F.sum("xg_total"), F.sum("xg_matches")).alias("xg_diff_mean"),
    )
    sums = {
        f"form{n}": F.sum(F.when(F.col("age") <= n, F.col("points")))
        for n in FORM_SIZES
    }
    form = (
        _get_recent_matches(
            stored.select(*TEAM_SEASON, F.inline("recent")), TEAM_SEASON
        )
        .groupBy(*TEAM_SEASON)
        .agg(
            F.max("position").alias("last_id"),
            *(c.alias(name) for name, c in sums.items()),
        )
    )
    both = totals.join(form, TEAM_SEASON)
    return both.select(*TEAM_SEASON, "matches", "last_id", *sums, "xg_diff_mean")


def _get_recent_matches(sides: DataFrame, keys: list[str]) -> DataFrame:
    return top_n_per_group(
        sides, keys, [F.desc("position"), "is_home"], max(FORM_SIZES), "age"
    )
