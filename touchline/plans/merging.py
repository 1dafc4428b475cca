"""Join matches, squads and published standings, and read the merged archive."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline.domain import FETCH_ORDER, LEAGUE_SEASON, MATCH_KEY, TEAM_SEASON
from touchline.operators import aliases, archive, squads, standings
from touchline.operators.cleaning import harmonize_columns, nans_to_null, split_rejects
from touchline.operators.results import TEAM_COLUMNS
from touchline.operators.skew import get_season_snapshot
from touchline.operators.team_lookup import allow_subset_key_partitioning
from touchline.plans import inputs
from touchline.runtime import materialize, resolve_output_dir, run_concurrently
from touchline.sources.tables import read_table, write_table


def join_squad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each match to both teams' squad age and market values, applying team name aliases."""
    matches = read_table(spark, data_dir, "match_stats").select(
        *MATCH_KEY, *TEAM_COLUMNS
    )
    return squads.join_squad_values(
        matches, inputs.load_current_squads(spark, data_dir)
    )


def join_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each match to both teams' latest published rank, goal difference and points."""
    matches = read_table(spark, data_dir, "match_stats").select(
        *MATCH_KEY, *TEAM_COLUMNS
    )
    return standings.join_standings(
        matches, inputs.load_current_standings(spark, data_dir)
    )


def build_merged_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the merged archive used by the models, overwriting any previous build.

    Squad and standings rows that fail type casting are written to quarantine tables alongside it.
    """
    out_dir = resolve_output_dir(spark, out_dir)

    def quarantine_rejects(
        typed: DataFrame, team_col: str, source_name: str
    ) -> DataFrame:
        accepted, rejected = split_rejects(
            materialize(typed), [*FETCH_ORDER, *LEAGUE_SEASON, team_col]
        )
        write_table(rejected, out_dir, f"rejected_{source_name}")
        return accepted

    snapshots = get_season_snapshot(read_table(spark, data_dir, "squad_value_rows"))
    standings_rows = read_table(spark, data_dir, "standings_rows").distinct()
    typed_squads, typed_standings = run_concurrently(
        spark,
        lambda: quarantine_rejects(
            squads.normalize_squad_values(snapshots), "team", "squad_value_rows"
        ),
        lambda: quarantine_rejects(
            standings.cast_standings(standings_rows), "team_name", "standings_rows"
        ),
    )
    aliased_squads = aliases.apply_aliases(
        typed_squads, read_table(spark, data_dir, "team_aliases")
    )
    return write_archive(
        read_table(spark, data_dir, "match_stats"),
        squads.deduplicate_squads(aliased_squads),
        standings.get_current_standings(typed_standings),
        out_dir,
    )


def write_archive(
    matches: DataFrame, team_squads: DataFrame, team_standings: DataFrame, out_dir: str
) -> DataFrame:
    """Write the merged archive, raising an error if the joins would duplicate a match.

    The left joins preserve the row count as long as squads and standings are unique per
    team-season, which is validated first. Output rows are counted with an `Observation` during
    the write, so the joins run only once.
    """
    teams = materialize(team_squads.join(team_standings, TEAM_SEASON, "full"))
    duplicate_keys = (
        teams.dropna(subset=TEAM_SEASON)
        .groupBy(*TEAM_SEASON)
        .count()
        .filter("count > 1")
    )
    if duplicate := duplicate_keys.first():
        raise RuntimeError(
            f"several squads or lines for {duplicate[:-1]}; nothing was written"
        )
    observation = Observation()
    merged = archive.merge_archive(matches, teams).observe(
        observation, F.count("*").alias("rows")
    )
    with allow_subset_key_partitioning(matches.sparkSession):
        output_df = write_table(merged, out_dir, "merged_matches")
    input_count = matches.count()
    output_count = observation.get["rows"]
    if input_count != output_count:
        raise RuntimeError(f"merging turned {input_count} matches into {output_count}")
    return output_df


def stack_seasons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the union of the match table and the legacy export, latest season first."""
    current = read_table(spark, data_dir, "match_stats").drop("match_id")
    legacy = read_table(spark, data_dir, "legacy_matches").withColumnRenamed(
        "row_id", "id"
    )
    combined = archive.stack_seasons(
        {
            "match_stats": nans_to_null(current),
            "legacy_matches": harmonize_columns(legacy, [*MATCH_KEY, *TEAM_COLUMNS]),
        }
    )
    return write_table(combined, resolve_output_dir(spark, out_dir), "stacked_matches")


def load_merged_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive with seasons assigned, numeric possession and NaN replaced by null."""
    return inputs.scan_matches(spark, data_dir)


def segment_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the archive's season blocks, including those not assigned to a named season."""
    return archive.summarize_season_blocks(
        read_table(spark, data_dir, "merged_matches")
    )


def unmatched_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team names that fail to join between results and squads and so need an alias."""
    return aliases.find_unmatched_names(_load_name_usage(spark, data_dir))


def suggest_team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely team for each unmatched squad name."""
    team_aliases = read_table(spark, data_dir, "team_aliases")
    return aliases.suggest_aliases(_load_name_usage(spark, data_dir), team_aliases)


def resolve_team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve alias chains and cycles so all spellings of a team map to one canonical name."""
    team_aliases = read_table(spark, data_dir, "team_aliases")
    return aliases.resolve_aliases(
        team_aliases, inputs.load_stored_sides(spark, data_dir)
    )


def _load_name_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    squad_rows = read_table(spark, data_dir, "squad_value_rows")
    snapshots = get_season_snapshot(
        squad_rows.select(*FETCH_ORDER, *LEAGUE_SEASON, "team")
    )
    team_aliases = read_table(spark, data_dir, "team_aliases")
    aliased_squads = aliases.apply_aliases(
        squads.clean_squad_names(snapshots), team_aliases
    )
    return aliases.summarize_name_usage(
        inputs.load_stored_sides(spark, data_dir), aliased_squads
    )
