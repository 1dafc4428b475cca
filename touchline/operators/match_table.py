"""Match table maintenance: id assignment, score upserts and deduplication after re-runs."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.domain import FETCH_ORDER, LEAGUE_SEASON, MATCH_KEY
from touchline.operators.ordering import rank_rows
from touchline.operators.results import SCORE_COLUMNS, TEAM_COLUMNS, get_valid_results
from touchline.operators.skew import (
    chunk_id,
    get_latest_per_key,
    broadcast_if_small,
    broadcast_or_salted_join,
)
from touchline.runtime import materialize

_LISTING_KEY = [*LEAGUE_SEASON, "match_id"]


def offset_batch_ids(batch: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Offset a batch's 1-based ids by the maximum existing id in each league-season."""
    max_ids = existing_df.groupBy(*LEAGUE_SEASON).agg(F.max("id").alias("_last_id"))
    joined_df = broadcast_or_salted_join(
        batch, max_ids, LEAGUE_SEASON, chunk_id(batch, "id"), "left"
    )
    offset_df = joined_df.withColumn(
        "id", F.col("id") + F.coalesce("_last_id", F.lit(0))
    )
    return offset_df.select(*batch.columns)


class ScoreMergeResult(NamedTuple):
    """The result of `merge_scores`. Neither DataFrame re-reads the match table."""

    changes: DataFrame
    changed_seasons: DataFrame


def merge_scores(existing_df: DataFrame, results: DataFrame) -> ScoreMergeResult:
    """Upsert each match's latest valid result into the existing matches.

    `changes` holds the changed rows with an `action`: an `updated` row keeps its id, teams and
    statistics; an `inserted` row has no statistics yet and gets its league-season's next id in
    listing order. `changed_seasons` holds all rows of the affected league-seasons after the merge.
    """
    source_df = get_valid_results(results).select(
        *_LISTING_KEY, *FETCH_ORDER, *TEAM_COLUMNS, *SCORE_COLUMNS
    )
    source_df = materialize(get_latest_per_key(source_df, _LISTING_KEY))
    target_df = materialize(_filter_to_league_seasons(existing_df, source_df))
    changes = materialize(_detect_score_changes(target_df, source_df))
    # Inserted rows have new ids, so only updated rows replace existing ones.
    updated_keys = broadcast_if_small(
        changes.filter(F.col("action") == "updated").select(*MATCH_KEY)
    )
    unchanged_df = _filter_to_league_seasons(target_df, changes).join(
        updated_keys, MATCH_KEY, "anti"
    )
    return ScoreMergeResult(changes, unchanged_df.unionByName(changes.drop("action")))


def drop_rerun_duplicates(matches: DataFrame) -> DataFrame:
    """Deduplicate matches, keeping the row with the lowest id and counting its `copies`.

    Rows with the same league-season, teams and scores are duplicates. A row with a null team
    can't be identified, so it is always kept.
    """
    dedup_keys = [*LEAGUE_SEASON, *TEAM_COLUMNS, *SCORE_COLUMNS]
    fallback_key = F.when(F.isnull("home_team") | F.isnull("away_team"), F.col("id"))
    payload = F.struct(*matches.drop(*dedup_keys).columns)
    return (
        matches.groupBy(*dedup_keys, fallback_key.alias("_alone"))
        .agg(F.min_by(payload, "id").alias("_first"), F.count("*").alias("copies"))
        .select(*dedup_keys, "_first.*", "copies")
        .select(*matches.columns, "copies")
    )


def _filter_to_league_seasons(matches: DataFrame, reference_df: DataFrame) -> DataFrame:
    seasons = reference_df.select(*LEAGUE_SEASON).distinct()
    return broadcast_or_salted_join(
        matches, seasons, LEAGUE_SEASON, chunk_id(matches, "id"), "semi"
    )


def _detect_score_changes(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Detect updates and inserts with a single join, filtering out unchanged matches early."""
    source_struct = F.struct(*FETCH_ORDER, *TEAM_COLUMNS, *SCORE_COLUMNS).alias(
        "_listed"
    )
    source_scores = {column: F.col(f"_listed.{column}") for column in SCORE_COLUMNS}
    changed_df = materialize(
        source_df.select(*_LISTING_KEY, source_struct)
        .join(target_df.withColumn("_stored", F.lit(True)), _LISTING_KEY, "left")
        .filter(~F.struct(*SCORE_COLUMNS).eqNullSafe(F.struct(*source_scores.values())))
    )
    updates = (
        changed_df.filter(F.isnotnull("_stored"))
        .withColumns(source_scores)
        .select(*target_df.columns, F.lit("updated").alias("action"))
    )

    unmatched_df = changed_df.filter(F.isnull("_stored")).select(
        *_LISTING_KEY, "_listed.*"
    )
    numbered_df = rank_rows(unmatched_df, LEAGUE_SEASON, FETCH_ORDER, "id").drop(
        *FETCH_ORDER
    )
    inserts = offset_batch_ids(numbered_df, target_df).withColumn(
        "action", F.lit("inserted")
    )
    return updates.unionByName(inserts, allowMissingColumns=True)
