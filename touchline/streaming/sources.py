"""Streaming file sources for declared tables."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.skew import broadcast_if_small
from touchline.sources.files import get_file_fingerprint, is_directory, list_dir, mark
from touchline.sources.tables import (
    VACATED,
    get_declared_schema,
    read_table,
    table_path,
)

# Identifies the source file of a streamed row.
FILE_ID_COLUMN = "file"

# Caps the micro-batch size when processing a backlog.
_MAX_FILES_PER_CORE = 64


class ReplacedInput(RuntimeError):
    """Raised when a single-file source has been replaced since it was streamed."""


def read_file_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream files from a directory with the schema of table `name`, plus `FILE_ID_COLUMN`."""
    return (
        spark.readStream.schema(get_declared_schema(name).add(VACATED, "boolean"))
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(path)
        .withColumn(FILE_ID_COLUMN, _file_id())
        .filter(f"{VACATED} is not true")
        .drop(VACATED)
    )


def list_current_file_ids(spark: SparkSession, path: str) -> DataFrame:
    """Return the IDs of the files currently in a source directory, broadcast if small."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return broadcast_if_small(files.select(_file_id().alias(FILE_ID_COLUMN)))


def prepare_stream_source_dir(
    spark: SparkSession, data_dir: str, name: str, out_dir: str, num_batches: int | None
) -> str:
    """Return the directory to stream a table from, staging the data if needed.

    A directory is monitored in place, so new files are picked up. A single file cannot grow or be
    read incrementally, so it is first split into a staging directory under `out_dir`. Replacing
    that file later raises `ReplacedInput`, because its new rows cannot be identified.
    """
    path = table_path(data_dir, name)
    staging_dir = f"{out_dir}/inbox/{name}"
    if is_directory(spark, path):
        return path
    marker = f"_cut-from-{get_file_fingerprint(spark, path)}"
    existing_markers = [
        entry
        for entry in list_dir(spark, staging_dir)
        if entry.startswith("_cut-from-")
    ]
    if not existing_markers:
        df = read_table(spark, data_dir, name)
        cores = spark.sparkContext.defaultParallelism
        rows_per_file = math.ceil(df.count() / ((num_batches or 1) * cores))
        df.write.option("maxRecordsPerFile", rows_per_file).mode("overwrite").parquet(
            staging_dir
        )
        mark(spark, f"{staging_dir}/{marker}")
    elif existing_markers != [marker]:
        raise ReplacedInput(
            f"{path} has changed since it was streamed into {out_dir}; start again with a new "
            "output folder, or deliver the table as a folder to which files are added"
        )
    return staging_dir


def stream_table(
    spark: SparkSession, path: str, name: str, num_batches: int | None
) -> DataFrame:
    """Stream a directory, reading existing files in `num_batches` micro-batches (more if large)."""
    cores = spark.sparkContext.defaultParallelism
    files_per_batch = _MAX_FILES_PER_CORE * cores
    if num_batches:
        num_files = len(
            spark.read.schema(get_declared_schema(name)).parquet(path).inputFiles()
        )
        files_per_batch = min(
            files_per_batch, max(1, math.ceil(num_files / num_batches))
        )
    return read_file_stream(spark, path, name, files_per_batch)


def _file_id() -> Column:
    """Hash the file path, normalising slashes after the scheme, where streams and listings differ."""
    return F.md5(F.regexp_replace("_metadata.file_path", ":/+", ":/"))
