"""Named jobs that run the corpus operators on the `documents`, `labels` and `files` tables.

Most return digests instead of texts and token ids, so that two runs or two copies of a corpus can
be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.boosted_trees import FlatTrees
from touchline.llm.byte_bpe import BytePairCodec, encode_documents
from touchline.llm.documents import read_documents, text_or_empty
from touchline.llm.expressions import words
from touchline.llm.licenses import scan_licenses
from touchline.llm.mixing import mix_sources
from touchline.llm.quality_classifier import (
    MAX_EXAMPLES,
    fit_quality_classifier,
    score_quality,
)
from touchline.llm.quality_rules import QualityRules, apply_quality_rules
from touchline.llm.sharding import assign_shards
from touchline.llm.simhash import (
    HAMMING_DISTANCE,
    SHINGLE_WORDS,
    cluster_near_duplicates,
)
from touchline.llm.substrings import remove_repeated_passages
from touchline.llm.token_files import read_token_files, write_token_files
from touchline.llm.tokenizing import resolve_tokenizer_path
from touchline.llm.winnowing import NGRAM_SIZE, WINDOW_SIZE, fingerprint_documents
from touchline.runtime import resolve_output_dir
from touchline.sources.tables import read_with_inferred_schema

BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to binary token files, then read back offsets, lengths and checksums."""
    tokens_dir = f"{resolve_output_dir(spark, out_dir)}/tokens"
    write_token_files(
        read_documents(spark, data_dir),
        tokens_dir,
        resolve_tokenizer_path(tokenizer),
        end_id,
    )
    tokens_df = read_token_files(spark, tokens_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks: str = BYTE_BPE_RANKS_FILE
) -> DataFrame:
    """Round-trip each text through byte-level BPE and return digests of the ids and bytes."""
    docs_df = read_documents(spark, data_dir).select("doc_id", "text")
    codec = BytePairCodec.from_file(resolve_tokenizer_path(ranks))
    return encode_documents(docs_df, codec).drop("text", "token_ids")


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the declared or inherited license of each row in the `files` table."""
    return scan_licenses(read_with_inferred_schema(spark, data_dir, "files"))


def substring_dedup(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    """Count the words removed from each document as duplicates of earlier passages."""
    docs_df = read_documents(spark, data_dir).select("doc_id", "text")
    deduped_df = remove_repeated_passages(docs_df, window).withColumn(
        "kept", words(text_or_empty())
    )
    return deduped_df.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts."""
    text = text_or_empty()
    docs_df = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded_df = assign_shards(
        docs_df, shards, position=F.col("text_hash"), size=F.col("size")
    )
    return sharded_df.drop("text_hash").withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def document_fingerprints(
    spark: SparkSession,
    data_dir: str,
    gram: int = NGRAM_SIZE,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Compute each document's winnowing fingerprint, as hashes with their positions."""
    fingerprints_df = fingerprint_documents(
        read_documents(spark, data_dir), gram, window
    )
    return fingerprints_df.select("doc_id", "fingerprint")


def simhash_classes(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = HAMMING_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(
        read_documents(spark, data_dir), shingle_words, distance
    )
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Score each document's quality with a model trained without the holdout labels."""
    model = train_quality_model(spark, data_dir, max_examples)
    scored_df = score_quality(
        read_documents(spark, data_dir).select("doc_id", "text"), model
    )
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def quality_rule_verdicts(
    spark: SparkSession, data_dir: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics, filter lines, and flag documents with enough text left to keep."""
    evaluated_df = apply_quality_rules(
        read_documents(spark, data_dir).select("doc_id", "text"), rules
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    n_removed_lines = (
        F.size(F.array_compact("line_faults")).cast("long").alias("n_removed_lines")
    )
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", n_removed_lines, "lost_chars"
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    exponent: float = 0.5,
    scale: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Resample and shuffle documents, weighting each source by its size raised to `exponent`."""
    return mix_sources(
        read_documents(spark, data_dir), exponent=exponent, scale=scale, seed=seed
    )


def train_quality_model(
    spark: SparkSession, folder: str, max_examples: int = MAX_EXAMPLES
) -> FlatTrees:
    """Train the quality classifier on the documents in `folder`, excluding the 20% holdout set."""
    labels_df = read_with_inferred_schema(spark, folder, "labels").filter(
        ~_is_holdout()
    )
    return fit_quality_classifier(
        read_documents(spark, folder), labels_df, max_examples
    )


def _is_holdout() -> Column:
    """Return true for a deterministic 20% of ids, and false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
