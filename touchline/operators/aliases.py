"""Team names differ between the results site and the valuation site; aliases reconcile them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.domain import LEAGUE_SEASON, TEAM_SEASON
from touchline.functions.text import normalized_words
from touchline.operators.graph import connected_components
from touchline.operators.skew import prepare_for_skew_join
from touchline.runtime import materialize

# Abbreviations for "club" or "company", treated as stop words because they identify no club.
LEGAL_FORMS = ["ac", "afc", "as", "cf", "fc", "fk", "ks", "sa", "sc", "sk", "sv"]

# Weights in `suggest_aliases` for a transitive alias match and for a team that already has a squad.
_CHAIN_WEIGHT = 0.97
_ALREADY_MATCHED_WEIGHT = 0.5


def apply_aliases(squads: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace each aliased `team` with its mapped name, the lexicographically first if several."""
    deduplicated_df = aliases.groupBy("league", "spelling").agg(F.min("team"))
    lookup_df = prepare_for_skew_join(deduplicated_df.toDF("league", "team", "_noted"))
    joined_df = squads.join(lookup_df, ["league", "team"], "left")
    return joined_df.withColumn("team", F.coalesce("_noted", "team")).select(
        *squads.columns
    )


def summarize_name_usage(team_matches: DataFrame, squads: DataFrame) -> DataFrame:
    """Return each name per league-season with its `matches` count and `has_squad` flag."""
    match_names_df = team_matches.select(*TEAM_SEASON, F.lit(False).alias("is_squad"))
    squad_names_df = squads.select(*TEAM_SEASON, F.lit(True).alias("is_squad"))
    return (
        match_names_df.union(squad_names_df)
        .groupBy(*LEAGUE_SEASON, F.col("team").alias("name"))
        .agg(
            F.count_if(~F.col("is_squad")).alias("matches"),
            F.bool_or("is_squad").alias("has_squad"),
        )
    )


def find_unmatched_names(usage: DataFrame) -> DataFrame:
    """Filter `summarize_name_usage` output to names found in just one source, given in `only_in`."""
    only_in = F.when(F.col("has_squad"), "squads").otherwise("matches").alias("only_in")
    unmatched_df = usage.filter((F.col("matches") > 0) != F.col("has_squad"))
    return unmatched_df.select(*LEAGUE_SEASON, "name", only_in)


def cluster_aliases(aliases: DataFrame) -> DataFrame:
    """Assign each `name` in the alias graph to its connected `component`, representing a club."""
    edges_df = aliases.withColumn("team", F.coalesce("team", "spelling"))
    return connected_components(edges_df, ["league"], ("spelling", "team"))


def resolve_aliases(aliases: DataFrame, team_matches: DataFrame) -> DataFrame:
    """Map every name in `aliases` to its club's `canonical` name.

    This is the club's lexicographically first name in the results, or its first overall if none
    appears there.
    """
    match_names_df = team_matches.select(
        "league", F.col("team").alias("name"), "team"
    ).distinct()
    members_df = materialize(
        cluster_aliases(aliases).join(match_names_df, ["league", "name"], "left")
    )
    summary_df = members_df.groupBy("league", "component").agg(
        F.coalesce(F.min("team"), F.col("component")).alias("canonical"),
        F.count("*").alias("club_names"),
        (F.count("team") > 0).alias("in_results"),
    )
    return members_df.join(
        prepare_for_skew_join(summary_df), ["league", "component"]
    ).drop("component", "team")


def suggest_aliases(usage: DataFrame, aliases: DataFrame) -> DataFrame:
    """Suggest the most likely team in the same league-season for each squad name without matches.

    To avoid pairwise comparison, each name is expanded into variants that act as blocking keys:
    the full name, each word, the name with one word or letter deleted, and its alias component.
    A text variant's weight is the fraction of the name it retains, and `similarity` is the
    product of both names' weights for a shared variant. Each variant therefore has one best team
    regardless of the squad name, so the join matches at most one row. Variants shared by many
    teams are down-weighted, as are teams that already have a squad. `suggested_team` is null if
    no variant is shared.
    """
    tokenized_df = materialize(
        usage.join(cluster_aliases(aliases), ["league", "name"], "left").withColumn(
            "words", _tokenize_name(F.col("name"))
        )
    )
    # Deduplicate spellings that differ only in case or accents, keeping the one with most matches.
    spelling = F.struct("name", "has_squad", "component")
    teams_df = (
        tokenized_df.filter(F.col("matches") > 0)
        .groupBy(*LEAGUE_SEASON, "words", normalized_words("name"))
        .agg(F.min_by(spelling, F.struct(-F.col("matches"), "name")).alias("team"))
        .select(*LEAGUE_SEASON, "words", "team.*")
    )

    weight = F.col("weight")
    adjusted_weight = weight * F.when(
        F.col("has_squad"), _ALREADY_MATCHED_WEIGHT
    ).otherwise(1.0)
    rarity = F.when(F.max(weight) == 1, 1.0).otherwise(F.max(weight) / F.sum(weight))
    best_teams_df = (
        _generate_name_variants(teams_df)
        .groupBy(*LEAGUE_SEASON, "variant")
        .agg(
            F.min_by("name", F.struct(-adjusted_weight, "name")).alias("team"),
            (F.max(adjusted_weight) * rarity).alias("team_weight"),
        )
    )

    similarity = F.coalesce(F.round(weight * F.col("team_weight"), 9), F.lit(0.0))
    return (
        _generate_name_variants(tokenized_df.filter(F.col("matches") == 0))
        .join(prepare_for_skew_join(best_teams_df), [*LEAGUE_SEASON, "variant"], "left")
        .groupBy(*LEAGUE_SEASON, "name")
        .agg(
            F.min_by("team", F.struct(-similarity, "team")).alias("suggested_team"),
            F.max(similarity).alias("similarity"),
        )
    )


def _tokenize_name(name: Column) -> Column:
    """Split a name into sorted, normalized words, dropping legal forms and parenthesized text."""
    words = normalized_words(F.regexp_replace(name, r"\([^()]*\)", " "))
    keywords = F.array_except(words, F.lit(LEGAL_FORMS))
    return F.array_sort(
        F.when(F.size(keywords) > 0, keywords).otherwise(normalized_words(name))
    )


def _generate_name_variants(names: DataFrame) -> DataFrame:
    """Return one row per name and hashed `variant`, with its `weight`."""
    words, full_name = F.col("words"), F.col("_whole")
    word_deletions = F.transform(
        words, lambda word: F.array_join(F.array_remove(words, word), "")
    )
    char_deletions = F.transform(
        F.sequence(F.lit(1), F.length(full_name)),
        lambda pos: F.overlay(full_name, F.lit(""), pos, 1),
    )
    variants = F.array_distinct(
        F.concat(F.array(full_name), words, word_deletions, char_deletions)
    )
    text_variants_df = (
        names.withColumn("_whole", F.array_join(words, ""))
        .withColumn("_text", F.explode_outer(F.array_remove(variants, "")))
        .select(
            *names.columns,
            F.when(F.isnotnull("_text"), F.xxhash64("_text")).alias("variant"),
            (F.length("_text") / F.length(full_name)).alias("weight"),
        )
    )
    alias_variants_df = names.filter(F.isnotnull("component")).withColumns(
        {
            "variant": F.xxhash64(F.lit("club"), "component"),
            "weight": F.lit(_CHAIN_WEIGHT),
        }
    )
    return text_variants_df.unionByName(alias_variants_df)
