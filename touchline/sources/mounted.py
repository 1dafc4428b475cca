"""Read and write large numbers of small Parquet partitions on a local or mounted disk.

Without its native library, Hadoop spawns a process for every local file and directory it creates,
which takes far longer than writing a league-season. Spark's reader likewise spends most of its
time opening small files. Tasks in this module use PyArrow instead.
"""

import itertools
import os
import uuid
import zlib
from collections.abc import Iterator, Sequence
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.runtime import materialize, get_shuffle_partitions
from touchline.sources.files import mark, mounted_path

_COMPRESSION_CODEC_CONF = "spark.sql.parquet.compression.codec"
_PARTITION_DIR_COLUMN = "_folder"
_BATCH_ROWS = 4096


def can_write(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is local or mounted and Arrow supports the session's codec."""
    is_codec_supported = spark.conf.get(_COMPRESSION_CODEC_CONF).lower() in (
        "snappy",
        "gzip",
        "zstd",
    )
    return is_codec_supported and mounted_path(spark, location) is not None


def write_partitions(
    df: DataFrame, partition_columns: Sequence[str], location: str
) -> None:
    """Write `df` to a new `location` with the same layout as `partitionBy(*partition_columns)`.

    `df` must be hash-partitioned and sorted by `partition_columns`, whose values must be safe in
    file names. Task retries then overwrite the same files, so no rows are duplicated.
    """
    spark = df.sparkSession
    root = mounted_path(spark, location)
    codec = spark.conf.get(_COMPRESSION_CODEC_CONF).lower()
    suffix = f"{uuid.uuid4().hex}.{codec}.parquet"
    string_columns = [
        name for name, dtype in df.drop(*partition_columns).dtypes if dtype == "string"
    ]
    options = {
        "compression": codec,
        "use_dictionary": string_columns,
        "write_page_checksum": True,
    }

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context, file_count = TaskContext.get(), 0
        for relative_dir, slices in itertools.groupby(
            _split_batches_by_partition(batches), itemgetter(0)
        ):
            partition_dir, (_, first_batch) = Path(root, relative_dir), next(slices)
            partition_dir.mkdir(parents=True, exist_ok=True)
            temp_path = partition_dir / f".attempt-{task_context.taskAttemptId()}"
            with pq.ParquetWriter(
                temp_path, first_batch.schema, store_schema=False, **options
            ) as writer:
                writer.write_batch(first_batch)
                for _, batch in slices:
                    writer.write_batch(batch)
            temp_path.replace(
                partition_dir / f"part-{task_context.partitionId():05d}-{suffix}"
            )
            file_count += 1
        yield pa.RecordBatch.from_pydict({"files": [file_count]})

    path_segments = (F.concat(F.lit(f"{name}="), name) for name in partition_columns)
    output_df = df.withColumn(
        _PARTITION_DIR_COLUMN, F.concat_ws("/", *path_segments)
    ).drop(*partition_columns)
    output_df.mapInArrow(write_batches, "files bigint").collect()
    mark(spark, f"{location}/_SUCCESS")


def read_partitions(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read all data files currently under `root`, verifying Parquet page checksums.

    Files are assigned to tasks individually, so a large partition is read in parallel.
    """
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with pq.ParquetFile(path, page_checksum_verification=True) as parquet_file:
                for data_batch in parquet_file.iter_batches(
                    _BATCH_ROWS, use_threads=False
                ):
                    buffer.append(pa.table(data_batch))
                    buffered_rows += data_batch.num_rows
                    if buffered_rows >= _BATCH_ROWS:
                        yield from _concat_to_batches(buffer, arrow_schema)
                        buffer, buffered_rows = [], 0
        yield from _concat_to_batches(buffer, arrow_schema)

    num_tasks = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return materialize(_list_files(spark, root).repartition(num_tasks)).mapInArrow(
        read_files, schema
    )


def _list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the `path` of each visible file under `root`, sharding directories across tasks."""
    num_shards = spark.sparkContext.defaultParallelism

    def list_shard_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids = {
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        }
        entries = (
            e
            for e in os.scandir(root)
            if zlib.crc32(os.fsencode(e.name)) % num_shards in shard_ids
        )
        paths = _iter_visible_files(entries)
        while path_batch := list(itertools.islice(paths, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pydict({"path": path_batch})

    return spark.range(0, num_shards, 1, num_shards).mapInArrow(
        list_shard_files, "path string"
    )


def _iter_visible_files(entries: Iterator[os.DirEntry]) -> Iterator[str]:
    for entry in entries:
        if not entry.name.startswith(("_", ".")):
            yield from (
                _iter_visible_files(os.scandir(entry))
                if entry.is_dir()
                else [entry.path]
            )


def _concat_to_batches(
    tables: list[pa.Table], schema: pa.Schema
) -> list[pa.RecordBatch]:
    """Concatenate small tables into one batch with `schema`, filling missing columns with nulls."""
    combined = pa.concat_tables(
        [schema.empty_table(), *tables], promote_options="default"
    )
    return combined.select(schema.names).combine_chunks().to_batches()


def _split_batches_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches at partition boundaries and yield (partition directory, slice) pairs."""
    for batch in batches:
        data_batch = batch.drop_columns(_PARTITION_DIR_COLUMN)
        offset = 0
        for partition_dir, group in itertools.groupby(
            batch[_PARTITION_DIR_COLUMN].to_pylist()
        ):
            row_count = len(list(group))
            yield partition_dir, data_batch.slice(offset, row_count)
            offset += row_count
