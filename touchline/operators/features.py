"""Feature tables for model training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.domain import CUTOFFS, TEAM_SEASON
from touchline.functions.football import finish_class, rank_rating
from touchline.operators.cleaning import drop_incomplete
from touchline.operators.league_tables import add_season_rank, with_prior_rank
from touchline.operators.ordering import top_n_per_group, repartition_for_sort
from touchline.operators.skew import chunk_id
from touchline.operators.team_matches import (
    HOME_FIRST_ORDER,
    match_order,
    get_first_n_matches,
    explode_cutoffs,
    xg_difference,
)
from touchline.runtime import preferring, get_shuffle_partitions, limit_file_split_size

SQUAD_FEATURES = ["market_value_mil", "avg_age"]
SQUAD_MATCHES = 3
PRESEASON_FEATURES = [*SQUAD_FEATURES, "elo_start"]
FORM_SIZES = (5, 10)
FORM_FEATURES = [*(f"form{size}" for size in FORM_SIZES), "xg_diff_mean"]
INSEASON_FEATURES = [*FORM_FEATURES, *PRESEASON_FEATURES]

# The home profile key uses points as a proxy for the season.
PROFILE_KEY = ["league", "team_name_home", "points_home"]
PROFILE_MEANS = [
    "xg_home",
    "total_shots_home",
    "corners_home",
    "yellow_cards_home",
    "home_market_value_avg_mil_eur",
    "home_avg_age",
]
PROFILE_INPUTS = [*PROFILE_MEANS, "goal_difference_home", "points_home", "rank_home"]

# Rows take many times their shuffle size during a sort, so keep AQE partitions small.
_ADVISORY_PARTITION_SIZE_SETTING = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "16m",
)
# AQE coalesces small partitions but never splits one for a sort, so start with many partitions.
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MIN_INITIAL_PARTITIONS = 200
# With many shuffle partitions, a map task buffers all its team-matches, about 10x its input size.
_SPLIT_BYTES = 16 * 2**20


def compute_last_n_means(
    team_matches: DataFrame,
    columns: Sequence[str] = SQUAD_FEATURES,
    n: int = SQUAD_MATCHES,
) -> DataFrame:
    """Average `columns` over each team-season's last `n` matches in home-first order."""
    last_matches = top_n_per_group(
        team_matches, TEAM_SEASON, ["is_home", F.desc("position")], n, "_from_end"
    )
    return last_matches.groupBy(*TEAM_SEASON).agg(
        F.max("_from_end").alias("matches_used"),
        *(F.avg(column).alias(column) for column in columns),
    )


def compute_cutoff_form(
    team_matches: DataFrame,
    cutoffs: Sequence[int] = CUTOFFS,
    order: str = HOME_FIRST_ORDER,
    window_sizes: Sequence[int] = FORM_SIZES,
) -> DataFrame:
    """Compute each team-season's form at every cutoff.

    `form<n>` sums the points of the last n of its `matches` up to the cutoff. `xg_diff_mean`
    averages over all matches up to the cutoff that have expected goals, counted in `matches_used`.
    """
    match_count = F.max("match_no").over(Window.partitionBy(*TEAM_SEASON))
    first_matches = get_first_n_matches(team_matches, max(cutoffs), order).withColumn(
        "_played", match_count
    )
    lag = F.least("cutoff", "_played") - F.col("match_no")
    return (
        explode_cutoffs(first_matches, cutoffs)
        .groupBy(*TEAM_SEASON, "cutoff")
        .agg(
            F.count("*").alias("matches"),
            *(
                F.sum(F.when(lag < size, F.col("points"))).alias(f"form{size}")
                for size in window_sizes
            ),
            F.count(xg_difference()).alias("matches_used"),
            F.avg(xg_difference()).alias("xg_diff_mean"),
        )
    )


def build_preseason_features(
    team_matches: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Build one row per team-season with squad value and age, prior-season rating and outcome.

    `elo_start` is null for a team that was not in the league the previous season. `row_count` is
    the approximate input size, computed if omitted. It affects partitioning only, not the result.
    """
    row_count = team_matches.count() if row_count is None else row_count
    return _with_rating_and_finish(
        _aggregate_team_seasons(team_matches, [], HOME_FIRST_ORDER, row_count),
        row_count,
    )


def build_inseason_features(
    team_matches: DataFrame,
    cutoffs: Sequence[int] = CUTOFFS,
    order: str = HOME_FIRST_ORDER,
    row_count: int | None = None,
) -> DataFrame:
    """Build one row per team-season and cutoff with form and preseason features.

    See `compute_cutoff_form` and `build_preseason_features` for the feature definitions.
    """
    cutoffs = sorted(set(cutoffs))
    row_count = team_matches.count() if row_count is None else row_count

    def build_cutoff_struct(cutoff: int) -> Column:
        fields = (F.col(f"{name}_at_{cutoff}").alias(name) for name in FORM_FEATURES)
        return F.struct(F.lit(cutoff).alias("cutoff"), *fields)

    teams = _with_rating_and_finish(
        _aggregate_team_seasons(team_matches, cutoffs, order, row_count), row_count
    )
    outcome_columns = ("matches", "points_total", "rank", "target")
    cutoff_rows = F.inline(F.array(*map(build_cutoff_struct, cutoffs)))
    return teams.select(
        *TEAM_SEASON, cutoff_rows, *PRESEASON_FEATURES, *outcome_columns
    )


def _aggregate_team_seasons(
    team_matches: DataFrame, cutoffs: Sequence[int], order: str, row_count: int
) -> DataFrame:
    """Aggregate squad means, totals and per-cutoff form columns for each team-season.

    Uses a single pass over `team_matches`. To limit skew, each chunk is first filtered to the
    matches that can affect the result, so tasks stay small even if a team has a third of all rows.
    """
    match_no = F.col("match_no")
    is_last_n = F.col("from_end") <= SQUAD_MATCHES
    chunked_df = team_matches.withColumn("chunk", chunk_id(team_matches, "position"))
    chunk_keys = [*TEAM_SEASON, "chunk"]
    numbered_df = _add_match_numbers_and_totals(
        repartition_for_sort(chunked_df, chunk_keys, row_count), chunk_keys, order
    )
    pruned_df = numbered_df.filter((match_no <= max([1, *cutoffs])) | is_last_n)
    totals = {
        f"chunk_{name}": F.when(match_no == 1, F.col(name))
        for name in ("played", "won")
    }
    repartitioned_df = repartition_for_sort(
        pruned_df.withColumns(totals), TEAM_SEASON, row_count
    )

    def build_form_aggregates(cutoff: int) -> list[Column]:
        lag = F.least(F.lit(cutoff), "played") - match_no
        sums = (
            F.sum(F.when(lag.between(0, size - 1), F.col("points")))
            for size in FORM_SIZES
        )
        exprs = [*sums, F.avg(F.when(match_no <= cutoff, xg_difference()))]
        return [
            expr.alias(f"{name}_at_{cutoff}")
            for name, expr in zip(FORM_FEATURES, exprs)
        ]

    # Sort first: summation order affects floating-point means, and therefore ties in model splits.
    return (
        _add_match_numbers_and_totals(repartitioned_df, TEAM_SEASON, order)
        .sortWithinPartitions(*TEAM_SEASON, "from_end")
        .groupBy(*TEAM_SEASON)
        .agg(
            *(
                F.avg(F.when(is_last_n, F.col(name))).alias(name)
                for name in SQUAD_FEATURES
            ),
            F.sum("chunk_played").alias("matches"),
            F.sum("chunk_won").alias("points_total"),
            *(expr for cutoff in cutoffs for expr in build_form_aggregates(cutoff)),
        )
    )


def _add_match_numbers_and_totals(
    team_matches: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Add forward and reverse match numbers, the match count and total points for each group.

    `from_end` numbers matches in reverse home-first order. Either `order` preserves stored order
    among home and among away matches, so it is derived from running counts without a second sort.
    """
    window = Window.partitionBy(*keys).orderBy(*match_order(order))
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windowed_df = team_matches.withColumns(
        {
            "match_no": F.row_number().over(window),
            "played": F.count("*").over(full_window),
            "won": F.sum("points").over(full_window),
            "_homes": F.sum("is_home").over(full_window),
            "_home_no": F.sum("is_home").over(running_window),
        }
    )
    home_first_no = F.expr("if(is_home = 1, _home_no, _homes + match_no - _home_no)")
    numbered_df = windowed_df.withColumn(
        "from_end", F.col("played") - home_first_no + 1
    )
    return numbered_df.drop("_homes", "_home_no")


def _with_rating_and_finish(teams: DataFrame, row_count: int) -> DataFrame:
    spark = teams.sparkSession
    num_partitions = max(get_shuffle_partitions(spark), _MIN_INITIAL_PARTITIONS)
    with (
        preferring(spark, *_ADVISORY_PARTITION_SIZE_SETTING),
        preferring(spark, _INITIAL_PARTITIONS_CONF, num_partitions),
        limit_file_split_size(spark, _SPLIT_BYTES),
    ):
        ranked_df = add_season_rank(teams)
    ranked_df = with_prior_rank(
        repartition_for_sort(ranked_df, ["league", "team"], row_count)
    )
    new_columns = {
        "elo_start": rank_rating(F.col("prior_rank")),
        "target": finish_class(F.col("rank")),
    }
    return ranked_df.withColumns(new_columns).drop("prior_rank")


def filter_complete_home_matches(archive: DataFrame) -> DataFrame:
    """Return the archive rows that have a published home team and all profile inputs."""
    return drop_incomplete(archive, ["team_name_home", *PROFILE_INPUTS])


def build_team_home_profiles(
    archive: DataFrame, keys: Sequence[str] = PROFILE_KEY
) -> DataFrame:
    """Aggregate each team's home matches, with its published goal difference and rank.

    With the default keys, seasons that a team finishes on equal points merge into one profile. For
    a loaded archive, add `season` to `keys` to keep them separate.
    """
    return (
        filter_complete_home_matches(archive)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("matches"),
            *(F.avg(column).alias(column) for column in PROFILE_MEANS),
            *(
                F.max(column).alias(column)
                for column in ("goal_difference_home", "rank_home")
            ),
        )
    )
