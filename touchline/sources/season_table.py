"""Tables partitioned by league and season, with partition-level overwrites."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from touchline.domain import LEAGUE_SEASON
from touchline.operators.skew import chunk_id, broadcast_if_small
from touchline.runtime import get_chunk_rows, preferring, get_shuffle_partitions
from touchline.sources import mounted
from touchline.sources.files import (
    find_first_visible_entry,
    is_directory,
    path_exists,
    mounted_path,
    commit_staging_dir,
    remove_temp_dir,
)
from touchline.sources.schemas import ROW_ORDER
from touchline.sources.tables import (
    PARTITION_COLUMNS,
    VACATED,
    SchemaMismatchError,
    get_declared_schema,
    empty_table,
    read_with_schema,
    table_path,
)

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# On a local or mounted disk, Hadoop writes a checksum sidecar for each file and, without its native
# library, spawns a process for every file and directory it creates. Use Parquet page checksums
# instead. Other file systems are not affected.
_WRITE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "parquet.page.write-checksum.enabled": "true",
}
_VERIFY_PAGE_CHECKSUMS_CONF = "parquet.page.verify-checksum.enabled"


class SeasonTable:
    """A Parquet table with a declared schema, partitioned by league and season."""

    def __init__(self, spark: SparkSession, base_dir: str, name: str):
        self.spark = spark
        self.name = name
        self.path = table_path(base_dir, name)
        self.schema = get_declared_schema(name)

    def exists(self) -> bool:
        return find_first_visible_entry(self.spark, self.path) is not None

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally restricted to the league-seasons present in `around`.

        A semi join on the partition columns lets Spark prune all other partitions. By default,
        Spark would launch one listing task per league and one scan task per few files, each with
        its own shuffle blocks, so the task count is capped based on the shuffle partition count.
        Full scans on a local or mounted disk use Arrow, which opens small files faster.
        """
        if not self.exists():
            return empty_table(self.spark, self.schema)
        schema = get_declared_schema(self.name).add(VACATED, "boolean")
        root = mounted_path(self.spark, self.path)
        if around is None and root and is_directory(self.spark, self.path):
            df = mounted.read_partitions(self.spark, root, schema)
            return df.filter(~F.col(VACATED)).drop(VACATED)
        if around is not None:
            for name in PARTITION_COLUMNS.values():
                schema.add(name, "string")
        num_tasks = max(
            get_shuffle_partitions(self.spark),
            4 * self.spark.sparkContext.defaultParallelism,
        )
        reader = self.spark.read.schema(schema).option(
            _VERIFY_PAGE_CHECKSUMS_CONF, True
        )
        # Spark parses partition paths serially, so skip partition inference unless pruning.
        reader = reader.option("recursiveFileLookup", around is None)
        with preferring(self.spark, _LISTING_PARALLELISM_CONF, num_tasks):
            df = reader.parquet(self.path).filter(~F.col(VACATED))
        if around is not None:
            partition_columns = _build_partition_columns(LEAGUE_SEASON)
            seasons = around.select(*LEAGUE_SEASON).distinct()
            partition_keys_df = broadcast_if_small(
                seasons.select(F.concat(*partition_columns.values()).alias("folder"))
            )
            # Dynamic partition pruning needs a filter on this side of the join. All keys pass it.
            partition_keys_df = partition_keys_df.filter(F.col("folder").contains("_"))
            df = df.join(
                partition_keys_df,
                F.concat(*partition_columns) == F.col("folder"),
                "semi",
            )
        return df.select(*self.schema.names).coalesce(num_tasks)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, creating the table if needed. Rows are not deduplicated."""
        df = self._checked(df)
        if path_exists(self.spark, self.path):
            self._writer(df).mode("append").parquet(self.path)
        else:
            self._create(df)

    def replace(self, df: DataFrame, seasons: DataFrame | None = None) -> None:
        """Overwrite only the league-season partitions present in `df` or `seasons`.

        Dynamic partition overwrite stages each partition and swaps it in whole, so none is ever
        partially written and the call is idempotent. It only replaces partitions that receive
        rows, so a partition to be emptied gets a `vacated` tombstone row, which reads filter out.
        """
        df = self._checked(df)
        if seasons is not None:
            populated_seasons_df = df.select(*LEAGUE_SEASON).distinct()
            tombstones_df = (
                seasons.select(*LEAGUE_SEASON)
                .distinct()
                .join(populated_seasons_df, LEAGUE_SEASON, "anti")
            )
            df = df.unionByName(
                tombstones_df.withColumn(VACATED, F.lit(True)), allowMissingColumns=True
            )
        if path_exists(self.spark, self.path):
            writer = self._writer(df)
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path)
        else:
            self._create(df)

    def _create(self, df: DataFrame) -> None:
        """Stage a new table and commit it in one rename; Spark would move partitions serially."""
        staging_dir = f"{self.path.rpartition('/')[0]}/.{self.name}-{uuid.uuid4().hex}"
        try:
            if mounted.can_write(self.spark, staging_dir):
                sorted_df = _repartition_for_write(
                    df, LEAGUE_SEASON, ROW_ORDER[self.name]
                )
                mounted.write_partitions(
                    sorted_df, list(PARTITION_COLUMNS.values()), staging_dir
                )
            else:
                self._writer(df).parquet(staging_dir)
            commit_staging_dir(self.spark, staging_dir, self.path)
        finally:
            remove_temp_dir(self.spark, staging_dir)

    def _checked(self, df: DataFrame) -> DataFrame:
        expected_fields = {
            (field.name, field.dataType.simpleString()) for field in self.schema
        }
        actual_fields = set(df.dtypes)
        if actual_fields != expected_fields:
            raise SchemaMismatchError(
                f"rows for {self.path} lack {sorted(expected_fields - actual_fields)} "
                f"and have undeclared {sorted(actual_fields - expected_fields)}"
            )
        return df.select(*self.schema.names, F.lit(False).alias(VACATED))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return _create_partitioned_writer(df, LEAGUE_SEASON, ROW_ORDER[self.name])


def write_by_league(
    df: DataFrame, base_dir: str, name: str, sort_columns: Sequence[str]
) -> DataFrame:
    """Write a table partitioned by league, overwriting any existing one, and read it back."""
    path = table_path(base_dir, name)
    writer = _create_partitioned_writer(df, ["league"], sort_columns)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return read_with_schema(df.sparkSession, path, df.schema)


def _build_partition_columns(keys: Sequence[str]) -> dict[str, Column]:
    """Build partition columns that encode each key as a short ASCII slug plus a hash.

    Raw values may be empty, exceed file name limits, or differ only in case or accents. The data
    files retain the original values.
    """

    def encode_partition_value(key: str) -> Column:
        slug = F.regexp_replace(F.left(key, F.lit(40)), "[^A-Za-z0-9]", "-")
        return F.concat(slug, F.lit("_"), F.hex(F.xxhash64(key)))

    return {PARTITION_COLUMNS[key]: encode_partition_value(key) for key in keys}


def _create_partitioned_writer(
    df: DataFrame, keys: Sequence[str], sort_columns: Sequence[str]
) -> DataFrameWriter:
    writer = _repartition_for_write(df, keys, sort_columns).write.options(
        **_WRITE_OPTIONS
    )
    return writer.partitionBy(*(PARTITION_COLUMNS[key] for key in keys))


def _repartition_for_write(
    df: DataFrame, keys: Sequence[str], sort_columns: Sequence[str]
) -> DataFrame:
    """Repartition and sort so small table partitions get one file and large ones span many tasks.

    If the first sort column is an integer, rows are distributed by its chunk ID. Rebalancing only
    considers bytes, so it would assign many tiny directories, which are slow to create, to one
    task. A league's seasons are colocated so that its directory is created once and moved whole.
    """
    partition_columns = _build_partition_columns(keys)
    if isinstance(df.schema[sort_columns[0]].dataType, IntegralType):
        repartitioned_df = _repartition_by_chunk(df, keys[0], sort_columns)
    else:
        repartitioned_df = df.hint("rebalance", *keys)
    return repartitioned_df.withColumns(partition_columns).sortWithinPartitions(
        *partition_columns, *sort_columns
    )


def _repartition_by_chunk(
    df: DataFrame, key: str, sort_columns: Sequence[str]
) -> DataFrame:
    """Repartition by `key` and the chunk ID of the first sort column.

    With multiple sort columns, the first is a fetch ID, which does not reflect partition size.
    In that case rows are counted per key and only large keys are chunked; otherwise every fetch
    of even the smallest league would get its own file.
    """
    spark = df.sparkSession
    chunk = chunk_id(df, sort_columns[0])
    if len(sort_columns) == 1:
        return df.repartition(get_shuffle_partitions(spark), key, chunk)
    key_counts_df = df.groupBy(key).agg(F.count("*").alias("_rows"))
    flagged_df = df.join(
        broadcast_if_small(
            key_counts_df.filter(F.col("_rows") > get_chunk_rows(spark))
        ),
        key,
        "left",
    )
    salt = F.when(F.isnotnull("_rows"), chunk)
    return flagged_df.repartition(get_shuffle_partitions(spark), key, salt).select(
        *df.columns
    )
