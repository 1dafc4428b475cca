"""License detection for every file in a collection of repositories.

Headers and license files are matched against templates by cosine similarity of sparse TF-IDF
vectors, computed with a join on shared terms. A file without its own notice inherits from the
license file in its nearest ancestor directory.

IDF is computed over the template licenses, because rare terms are what distinguish them. A file's
score is therefore independent of the other files in the scan.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.documents import nest_columns, text_or_empty, unnest_columns
from touchline.llm.expressions import bind
from touchline.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from touchline.operators.skew import broadcast_or_salted_join
from touchline.runtime import materialize, get_shuffle_partitions

UNRECOGNISED = "NOASSERTION"

# Matches LICENSE, COPYING.LESSER, LICENSE-MIT.txt, etc., but not source files such as license.py.
_LICENSE_FILE_PATTERN = (
    r"(?i)^(\w+-)?((un)?licen[cs]e|copying|copyright)"
    r"([-_][a-z]+[-.\d]*)?(\.(txt|md|rst|lesser|lib|apache|bsd|mit))?$"
)
# Every license notice contains at least one of these substrings.
_LICENSE_KEYWORDS = (
    "licen",
    "reserved",
    "public domain",
    "warrant",
    "creative commons",
    "cc by",
    "cc0",
    "gpl",
)
# Matches a line or block comment in common programming languages.
_COMMENT_PATTERN = r"(?:#|//|--|;|%)[^\n]*+|/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\""
# Copyright statements are stripped: the holder varies by file and does not identify the license.
_COPYRIGHT_PATTERN = r"(copyright|\(c\)|©)[ (c)©]{0,8}\d{4}.{0,120}?(?=\. |\n|$|all rights|licen|released)"
_UNSEEN_TERM_WEIGHT = 1.5
_DIRECTORY_KEY = ["repository", "directory"]


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.75,
) -> DataFrame:
    """Detect each file's license from its `repository`, `path` and `text`, replacing `text` with:

      `license`         license identifier; null if the file neither declares nor inherits one
      `license_score`   cosine similarity to the template, at least `threshold`
      `license_origin`  `own` or `inherited`
      `license_path`    path of the file where the license was found

    License files are matched both in full and by paragraph. Other files are matched on their header
    comments and on every line that contains a license keyword. The highest similarity wins, with
    ties broken by passage order, then by path or identifier. "All rights reserved" is used only as
    a fallback. An unmatched license file yields `NOASSERTION`, which overrides licenses in parent
    directories. Each file gets one license even if it quotes several, and a version without a
    template may be reported as the most similar license.

    Null texts and paths are treated as empty, and files with a null repository are grouped into one
    unnamed repository. Duplicate rows are preserved. `templates` holds (identifier, text) pairs.
    """
    spark = files_df.sparkSession
    num_partitions = get_shuffle_partitions(files_df.sparkSession)
    scanned_df = materialize(_with_passages(files_df))
    notices_df = scanned_df.filter(F.size("passages") > 0).select("notice", "passages")
    matches_df = _find_best_matches(
        notices_df.dropDuplicates(["notice"]),
        _build_inverted_index(spark, templates),
        threshold,
    )

    salt = F.pmod(F.xxhash64("repository", "path", "origin"), F.lit(num_partitions))
    own_df = broadcast_or_salted_join(
        scanned_df.drop("passages"), matches_df, ["notice"], salt, "left"
    ).withColumn(
        "license", F.coalesce("license", F.when(F.col("is_license_file"), UNRECOGNISED))
    )
    inherited_df = _find_nearest_licenses(
        scanned_df.select(*_DIRECTORY_KEY).distinct(), own_df.filter("is_license_file")
    )
    joined_df = broadcast_or_salted_join(
        own_df, inherited_df, _DIRECTORY_KEY, salt, "left"
    )

    def own_or_inherited(name: str) -> Column:
        return F.when(F.isnotnull("license"), F.col(name)).otherwise(
            F.col(f"inherited_{name}")
        )

    origin = F.when(F.isnotnull("license"), "own").when(
        F.isnotnull("inherited_path"), "inherited"
    )
    return unnest_columns(
        joined_df,
        license=own_or_inherited("license"),
        license_score=own_or_inherited("score"),
        license_origin=origin,
        license_path=own_or_inherited("path"),
    )


def _with_passages(files_df: DataFrame) -> DataFrame:
    """Replace each file's text with normalized `passages`, and add their hash and the directory.

    Notices that differ only in formatting or copyright holder share a hash and are scored once.
    """
    text = F.col("text")
    path_parts = F.col("steps")
    is_license_file = F.col("is_license_file")
    header = F.regexp_extract(text, rf"(?s)\A(?:\s*+(?>{_COMMENT_PATTERN}))++", 0)
    paragraphs = F.array_prepend(F.split(text, r"\n\s*\n"), text)
    lines = F.array_prepend(F.split(text, "\n"), header)
    candidates = F.when(is_license_file, paragraphs).otherwise(lines)
    normalized = F.transform(
        F.filter(candidates, _has_license_keyword), _normalize_terms
    )
    passages = F.when(_has_license_keyword(text), F.array_distinct(normalized))
    repository = F.coalesce(F.col("repository").cast("string"), F.lit(""))
    return (
        nest_columns(
            files_df,
            text=text_or_empty(),
            repository=repository,
            path=F.ifnull("path", F.lit("")),
        )
        .withColumn(
            "steps", F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
        )
        .withColumn(
            "is_license_file",
            F.substring_index("path", "/", -1).rlike(_LICENSE_FILE_PATTERN),
        )
        .withColumn("passages", F.coalesce(passages, F.array()))
        .withColumns(
            {
                "row": F.col("row").dropFields("text"),
                "directory": _path_prefix(
                    path_parts, F.greatest(F.size(path_parts) - 1, F.lit(0))
                ),
                "notice": F.md5(F.to_json("passages")),
                "origin": F.spark_partition_id(),
            }
        )
        .drop("text", "steps")
    )


def _has_license_keyword(text: Column) -> Column:
    keywords = F.lit(list(_LICENSE_KEYWORDS))
    return bind(
        F.lower(text),
        lambda lowered: F.exists(keywords, lambda keyword: lowered.contains(keyword)),
    )


def _normalize_terms(passage: Column) -> Column:
    """Return a passage's words and version numbers, normalized and separated by spaces."""
    cleaned = F.regexp_replace(F.lower(passage), _COPYRIGHT_PATTERN, " ")
    cleaned = F.regexp_replace(
        F.replace(cleaned, F.lit("licenc"), F.lit("licens")), r"\.0\b", ""
    )
    return F.concat_ws(
        " ", F.regexp_extract_all(cleaned, F.lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)
    )


def _term_frequencies(passages_df: DataFrame) -> DataFrame:
    """Return one row per distinct `term` in each `passage`, with its log-scaled frequency `tf`."""
    key_cols = passages_df.drop("passage").columns
    terms_df = passages_df.select(
        *key_cols, F.explode(F.split("passage", " ")).alias("term")
    )
    return terms_df.groupBy(*key_cols, "term").agg(
        (1 + F.log(F.count("*"))).alias("tf")
    )


def _l2_normalized_weight(*partition_cols: str) -> Column:
    weight = F.col("tf") * F.coalesce("idf", F.lit(_UNSEEN_TERM_WEIGHT))
    return weight / F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy(*partition_cols))
    )


def _build_inverted_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build one posting per template and `term`, with its `idf` and L2-normalized weight."""
    template_array = F.from_json(
        F.lit(json.dumps(list(templates))), "array<array<string>>"
    )
    terms_df = _term_frequencies(
        spark.range(1)
        .coalesce(1)
        .select(F.posexplode(template_array).alias("template", "pair"))
        .withColumns(
            {"license": F.col("pair")[0], "passage": _normalize_terms(F.col("pair")[1])}
        )
        .drop("pair")
    )
    doc_frequency = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    weighted_df = terms_df.withColumn(
        "idf", 1 + F.log(len(dict(templates)) / doc_frequency)
    )
    return materialize(
        weighted_df.withColumn(
            "template_weight", _l2_normalized_weight("template")
        ).drop("tf")
    )


def _find_best_matches(
    notices_df: DataFrame, index_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the best `license` and `score` for each distinct notice that matches a template.

    Every step preserves the partitioning by notice, and the broadcast index grows only with the
    templates. Cosine similarity is bounded by the norm of a passage's vector restricted to the
    template vocabulary, so prose that only mentions a license is pruned before the postings join.
    """
    passages_df = notices_df.select(
        "notice", F.posexplode("passages").alias("number", "passage")
    )
    similarity = F.round(F.sum(F.col("weight") * F.col("template_weight")), 9)
    squared_vocab_weight = F.when(F.isnotnull("idf"), F.col("weight") ** 2)
    upper_bound = F.sqrt(
        F.sum(squared_vocab_weight).over(Window.partitionBy("notice", "number"))
    )
    best_match = F.min_by(
        F.struct("license", "score"), _match_sort_key("number", "license")
    )
    return (
        _term_frequencies(passages_df)
        .join(F.broadcast(index_df.select("term", "idf").distinct()), "term", "left")
        .withColumn("weight", _l2_normalized_weight("notice", "number"))
        .withColumn("ceiling", F.round(upper_bound, 9))
        .filter(F.col("ceiling") >= threshold)
        .join(F.broadcast(index_df.drop("idf")), "term")
        .groupBy("notice", "number", "template", "license")
        .agg(similarity.alias("score"))
        .filter(F.col("score") >= threshold)
        .groupBy("notice")
        .agg(best_match.alias("best"))
        .select("notice", "best.*")
    )


def _find_nearest_licenses(
    directories_df: DataFrame, license_files_df: DataFrame
) -> DataFrame:
    """For each directory, return the best license file from the nearest ancestor that has one."""
    match_cols = ["license", "score", "path"]
    declared_df = (
        license_files_df.groupBy("repository", F.col("directory").alias("ancestor"))
        .agg(
            F.min_by(F.struct(*match_cols), _match_sort_key("path", "license")).alias(
                "best"
            )
        )
        .select("repository", "ancestor", "best.*")
    )
    path_parts = F.array_remove(F.split("directory", "/"), "")
    ancestors_df = directories_df.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size(path_parts)))
    )
    ancestors_df = ancestors_df.withColumn(
        "ancestor", _path_prefix(path_parts, F.col("depth"))
    )
    salt = F.pmod(
        F.xxhash64("directory"),
        F.lit(get_shuffle_partitions(directories_df.sparkSession)),
    )
    return (
        broadcast_or_salted_join(
            ancestors_df, declared_df, ["repository", "ancestor"], salt
        )
        .groupBy(*_DIRECTORY_KEY)
        .agg(F.max_by(F.struct(*match_cols), "depth").alias("nearest"))
        .select(
            *_DIRECTORY_KEY,
            *(F.col("nearest")[name].alias(f"inherited_{name}") for name in match_cols),
        )
    )


def _match_sort_key(*tiebreak_cols: str) -> Column:
    """Return a sort key that puts the best match first."""
    return F.struct(
        F.isnull("score"),
        F.col("license") == ALL_RIGHTS_RESERVED,
        -F.col("score"),
        *tiebreak_cols,
    )


def _path_prefix(path_parts: Column, depth: Column) -> Column:
    return F.concat_ws("/", F.slice(path_parts, 1, depth))
