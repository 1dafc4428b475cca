"""Helpers for reading documents and passing their columns through an operator."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import configure_arrow_batch_size
from touchline.sources.files import get_size_bytes
from touchline.sources.tables import table_path

MAX_LONG = 2**63 - 1
DOCUMENT_KEY = ["id", "version"]

# Spark's minimum split size for a file scan.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is too small for one split per core.

    Also calls `configure_arrow_batch_size` on the session, because text rows are large.
    """
    configure_arrow_batch_size(spark)
    path = table_path(data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    docs_df = spark.read.parquet(path)
    is_small = get_size_bytes(spark, path) < parallelism * _MIN_SPLIT_BYTES
    return docs_df.repartition(parallelism, "doc_id") if is_small else docs_df


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_key_columns() -> dict[str, Column]:
    """Return a composite key that identifies and orders documents despite null or duplicate ids.

    `id` is the `doc_id`, with nulls sorted last. `version` is a hash of the text that distinguishes
    different texts with the same id. Rows that match on both are the same document.
    """
    return {
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_LONG)),
        "version": F.xxhash64(text_or_empty()),
    }


def nest_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `temp_cols`, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in temp_cols.items())
    )


def unnest_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `row` struct and append `results`, overwriting columns of the same name."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {name.lower(): column.alias(name) for name, column in results.items()}
    return df.select(*columns.values())


def apply_preserving_schema(
    df: DataFrame, input_cols: Sequence[str], operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that may modify `input_cols`, and drop any columns it adds."""
    passthrough_cols = [
        F.col(f"`{name.replace('`', '``')}`") for name in df.drop(*input_cols).columns
    ]
    result_df = operator(
        df.select(*input_cols, F.struct(*passthrough_cols).alias("others"))
    )
    return result_df.select(
        *(
            name if name in input_cols else F.col("others")[name].alias(name)
            for name in df.columns
        )
    )
