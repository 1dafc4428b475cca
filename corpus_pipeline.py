"""Pipeline that turns raw documents into a shuffled, tokenized training mixture.

Each stage consumes the full output of the previous stage. Outputs are written to Parquet and read
back, which truncates the lineage and allows each stage to be inspected. All stages except the last
preserve their input columns. See the individual operators for null and duplicate handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import cli
from touchline.llm.byte_bpe import BytePairCodec, encode_documents
from touchline.llm.documents import read_documents, apply_preserving_schema
from touchline.llm.jobs import BYTE_BPE_RANKS_FILE, train_quality_model
from touchline.llm.mixing import mix_sources
from touchline.llm.quality_classifier import drop_low_quality
from touchline.llm.simhash import drop_near_duplicates
from touchline.llm.substrings import remove_repeated_passages
from touchline.llm.tokenizing import resolve_tokenizer_path
from touchline.runtime import resolve_output_dir
from touchline.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in `sf_dir`."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and drop documents that become empty.

    `n_chars` is recomputed for modified documents.
    """

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        is_unchanged = F.col("n_removed") == 0
        deduped_df = remove_repeated_passages(df).filter(
            is_unchanged | (F.col("text") != "")
        )
        n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
        return deduped_df.withColumn("n_chars", n_chars)

    return apply_preserving_schema(
        docs, ["doc_id", "text", "n_chars"], deduplicate_passages
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, weighted by the square root of their size. Upsampled rows keep their id."""
    return apply_preserving_schema(docs, ["doc_id", "text", "source"], mix_sources)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with byte-level BPE token ids and hashes of the ids and the decoded text."""
    codec = BytePairCodec.from_file(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))
    return encode_documents(docs, codec).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage writes a new table, named after the stage, to `out_dir`. If `out_dir` is omitted,
    tables are written to a new subdirectory of the shared `spark.checkpoint.dir` directory.
    """
    resolved_out_dir = resolve_output_dir(spark, out_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(
            stage(spark, docs, sf_dir), resolved_out_dir, name, mode="errorifexists"
        )
    return docs


if __name__ == "__main__":
    cli.main(offered={"run": run})
