"""The merged archive: the union of a league's seasons, ordered by `seq` with the newest first."""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.domain import ARCHIVE_SEASONS, MATCH_KEY
from touchline.operators.cleaning import nans_to_null, normalize_percent
from touchline.operators.ordering import top_n_per_group, number_rows, add_running_sums
from touchline.operators.skew import chunk_id, broadcast_or_salted_join
from touchline.operators.squads import get_squad_column_mapping
from touchline.operators.standings import get_standings_column_mapping
from touchline.operators.team_lookup import join_team_lookup


def segment_seasons(archive: DataFrame) -> DataFrame:
    """Add a `block` index per league. Each row with `id` 1 starts a block; earlier rows get -1."""
    is_block_start = (F.col("id") == 1).cast("int")
    segmented_df = add_running_sums(
        archive, ["league"], ["seq"], {"block": is_block_start}
    )
    return segmented_df.withColumn("block", (F.col("block") - 1).cast("int"))


def assign_season_names(
    blocks: DataFrame, seasons: Sequence[str] = ARCHIVE_SEASONS
) -> DataFrame:
    """Add the `season` of each `block`; null for blocks beyond `seasons`."""
    return blocks.withColumn("season", F.get(F.lit(list(seasons)), F.col("block")))


def summarize_season_blocks(
    archive: DataFrame, seasons: Sequence[str] = ARCHIVE_SEASONS
) -> DataFrame:
    """Return one row per league and block, with its season, match count and `seq` range."""
    blocks_df = (
        segment_seasons(archive)
        .groupBy("league", "block")
        .agg(
            F.count("*").alias("matches"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    with_season_df = assign_season_names(blocks_df, seasons)
    return with_season_df.select(
        "league", "block", "season", "matches", "first_seq", "last_seq"
    )


def infer_seasons(
    archive: DataFrame, seasons: Sequence[str] = ARCHIVE_SEASONS
) -> DataFrame:
    """Add the same `season` as `segment_seasons` followed by `assign_season_names`.

    Only the start rows of each league's first few blocks are needed. This avoids sorting the
    archive, and also avoids shuffling it as long as those rows can be broadcast.
    """
    block_numbers = range(1, len(seasons) + 2)
    start_rows_df = top_n_per_group(
        archive.filter(F.col("id") == 1), ["league"], ["seq"], block_numbers[-1], "_nth"
    )
    boundaries_df = start_rows_df.groupBy("league").agg(
        *(
            F.max(F.when(F.col("_nth") == n, F.col("seq"))).alias(f"_start{n}")
            for n in block_numbers
        )
    )
    block = F.greatest(
        *(F.when(F.col("seq") >= F.col(f"_start{n}"), n - 1) for n in block_numbers)
    )
    joined_df = broadcast_or_salted_join(
        archive, boundaries_df, ["league"], chunk_id(archive, "seq"), "left"
    )
    with_season_df = assign_season_names(joined_df.withColumn("block", block), seasons)
    return with_season_df.select(*archive.columns, "season")


def load_archive(
    archive: DataFrame, seasons: Sequence[str] = ARCHIVE_SEASONS
) -> DataFrame:
    """Prepare the archive for analysis: parse possession as numbers and replace NaN with null.

    If the `season` column is missing, it is inferred from the row order.
    """
    if "season" not in archive.columns:
        archive = infer_seasons(archive, seasons)
    cleaned_df = normalize_percent(
        nans_to_null(archive), ["possession_home", "possession_away"]
    )
    return cleaned_df.select(
        "seq", *MATCH_KEY, *cleaned_df.drop("seq", *MATCH_KEY).columns
    )


def stack_seasons(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union match tables, recording each table's name in `source`; missing columns are null.

    `seq` numbers a league's rows by season, newest first, then in the order of `tables`, then
    by `id`.
    """
    source_dfs = [
        table.withColumns({"source": F.lit(name), "_precedence": F.lit(precedence)})
        for precedence, (name, table) in enumerate(tables.items())
    ]
    union_df = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), source_dfs
    )
    order_cols = ["season", "_precedence", "id"]
    numbered_df = number_rows(
        union_df, ["league"], order_cols, "seq", descending=["season"]
    )
    leading_cols = ["league", "seq", "season", "source", "id"]
    return numbered_df.select(
        *leading_cols, *union_df.drop(*leading_cols, "_precedence").columns
    )


def merge_archive(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Build the archive: every match with its `seq`, both squads and the home team's standings.

    `teams` has one row per team-season, with its squad and standings columns.
    """
    numbered_df = number_rows(
        matches, ["league"], ["season", "id"], "seq", ["season"], chunk="_part"
    )
    home_cols = get_squad_column_mapping("home")
    away_cols = get_squad_column_mapping("away")
    standings_cols = get_standings_column_mapping("home")
    joined_df = join_team_lookup(
        numbered_df,
        teams,
        {"home": home_cols | standings_cols, "away": away_cols},
        chunk="_part",
    )
    match_cols = [*MATCH_KEY, "seq", *matches.drop(*MATCH_KEY).columns]
    return joined_df.select(
        *match_cols, *home_cols.values(), *away_cols.values(), *standings_cols.values()
    )
