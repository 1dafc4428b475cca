"""Parquet table I/O. Each table is stored at `<folder>/<name>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.sources.files import find_first_visible_entry, list_dir
from touchline.sources.schemas import SCHEMAS

# Tombstone flag: true on the placeholder row of a league-season overwritten with no data.
VACATED = "vacated"
# Columns used only to name the league and season partition directories.
PARTITION_COLUMNS = {"league": "league_folder", "season": "season_folder"}


class SchemaMismatchError(ValueError):
    """Raised when a table or batch does not match its declared schema."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def get_declared_schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def list_tables(spark: SparkSession, folder: str) -> list[str]:
    """List the tables in `folder`, declared or not, skipping directories with no data."""
    entries = (
        entry for entry in list_dir(spark, folder) if not entry.startswith(("_", "."))
    )
    names = (
        entry.removesuffix(".parquet")
        for entry in entries
        if entry.endswith(".parquet")
    )
    return sorted(
        name
        for name in names
        if find_first_visible_entry(spark, table_path(folder, name))
    )


def read_table(
    spark: SparkSession, folder: str, name: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Read a table with its declared schema, plus any `optional` columns that are present.

    Declared columns are validated because the Parquet reader silently fills missing ones with nulls.
    """
    path = table_path(folder, name)
    declared_schema = get_declared_schema(name)
    stored_schema = spark.read.parquet(path).schema
    missing = [
        column for column in declared_schema.names if column not in stored_schema.names
    ]
    if missing:
        raise SchemaMismatchError(
            f"table {name} at {path} lacks the columns: {', '.join(missing)}"
        )
    extra_fields = [
        stored_schema[column]
        for column in (*optional, VACATED)
        if column in stored_schema.names
    ]
    df = read_with_schema(
        spark, path, StructType(declared_schema.fields + extra_fields)
    )
    return (
        df.filter(~F.col(VACATED)).drop(VACATED)
        if VACATED in stored_schema.names
        else df
    )


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read only the columns in `schema`, dropping any extra discovered partition columns."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_table_or_empty(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a declared table, or return an empty DataFrame if it has not been written yet."""
    path = table_path(folder, name)
    schema = get_declared_schema(name)
    if find_first_visible_entry(spark, path) is None:
        return empty_table(spark, schema)
    return read_with_schema(spark, path, schema)


def read_with_inferred_schema(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its inferred schema, for jobs that adapt to the available columns."""
    df = spark.read.parquet(table_path(folder, name)).drop(*PARTITION_COLUMNS.values())
    return df.filter(~F.col(VACATED)).drop(VACATED) if VACATED in df.columns else df


def write_table(
    df: DataFrame, folder: str, name: str, mode: str = "overwrite"
) -> DataFrame:
    """Write a table and read it back from storage."""
    path = table_path(folder, name)
    df.write.mode(mode).parquet(path)
    return read_with_schema(df.sparkSession, path, df.schema)


def write_partitioned(
    df: DataFrame, folder: str, name: str, partition_column: str
) -> DataFrame:
    """Write a table partitioned by `partition_column` in a single pass and read it back."""
    path = table_path(folder, name)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(partition_column).parquet(path)
    return read_with_schema(df.sparkSession, path, df.schema)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(F.lit(None).cast(schema).alias("row")).select("row.*")
