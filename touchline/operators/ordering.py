"""Row numbers and running sums for groups of any size.

A standard window sorts each group in one task, and one league may hold a third of all rows. To
handle this skew, each group is split into consecutive chunks in sort order. Chunks are summed
independently, and a window over the small table of chunk totals provides each chunk's offset.

Group and order columns must not be null.
"""

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.skew import chunk_id, store_and_measure
from touchline.runtime import get_chunk_rows, materialize, get_sort_partition_rows

_CHUNK_COLUMN = "_chunk"


def add_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    descending: Collection[str] = (),
    position: str | None = None,
    chunk: str | None = None,
) -> DataFrame:
    """Add running sums of integer expressions within each group, including the current row.

    `order` must include an integer `position` column, such as `id` or `seq`, which defaults to its
    last column. `chunk` optionally names an output column for the chunk id, so downstream steps
    can reuse the partitioning and avoid a shuffle.
    """
    summed_df = _RunningSumBuilder(keys, order, sums, descending).by_position(
        df, position or order[-1]
    )
    return (
        summed_df.withColumnRenamed(_CHUNK_COLUMN, chunk)
        if chunk
        else summed_df.drop(_CHUNK_COLUMN)
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    descending: Collection[str] = (),
    chunk: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1. `order` must end with an integer position column."""
    return add_running_sums(df, keys, order, {name: F.lit(1)}, descending, chunk=chunk)


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    descending: Collection[str] = (),
) -> DataFrame:
    """Number each group's rows from 1, ordered by arbitrary columns. Materializes the input."""
    return _RunningSumBuilder(keys, order, {name: F.lit(1)}, descending).by_ranges(df)


def add_rolling_sum(
    df: DataFrame, keys: Sequence[str], number: str, value: str, size: int, name: str
) -> DataFrame:
    """Add the sum of `value` over the last `size` rows, ordered by a gapless row `number`.

    Each chunk's trailing rows are replicated into the next chunk, so no task needs the whole group.
    """
    chunk_size = max(get_chunk_rows(df.sparkSession), size)
    source_chunk = F.expr(f"`{number}` div {chunk_size}")
    overlap_chunk = F.expr(f"(`{number}` + {size - 1}) div {chunk_size}")
    window = (
        Window.partitionBy(*keys, _CHUNK_COLUMN)
        .orderBy(number)
        .rowsBetween(1 - size, 0)
    )
    return (
        df.withColumn(_CHUNK_COLUMN, F.explode(F.sequence(source_chunk, overlap_chunk)))
        .withColumn(name, F.sum(value).over(window))
        .filter(F.col(_CHUNK_COLUMN) == source_chunk)
        .drop(_CHUNK_COLUMN)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int, name: str
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1.

    Spark applies the limit map-side, so even a large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).filter(F.col(name) <= n)


def repartition_for_sort(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition up to `row_count` rows for windows over `keys`.

    Spark never splits a partition for a sort, and coalesces by compressed size, a fraction of the
    sort's memory use. Targeting `get_sort_partition_rows` rows per partition scales the task count
    with the input, regardless of the session's shuffle settings.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(row_count / get_sort_partition_rows(spark))
    if num_partitions <= 1:
        return df
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def take_ordered(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows in ascending `order`, with a 1-based `place` column."""
    row = F.struct(*order, *df.drop(*order).columns)
    top_rows = (
        df.orderBy(*order).limit(n).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    )
    return (
        top_rows.select(F.posexplode("rows").alias("index", "row"))
        .select((F.col("index") + 1).alias("place"), "row.*")
        .select("place", *df.columns)
    )


@dataclass(frozen=True)
class _RunningSumBuilder:
    """A running sum specification with three execution strategies."""

    keys: Sequence[str]
    order: Sequence[str]
    terms: Mapping[str, Column]
    descending: Collection[str]

    def in_window(self, df: DataFrame) -> DataFrame:
        """Compute the sums with a standard window, for groups known to be small."""
        window = Window.partitionBy(*self.keys).orderBy(*self._sort_order())
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns(
            {
                name: F.sum(term).over(running_window)
                for name, term in self.terms.items()
            }
        )

    def by_ranges(self, df: DataFrame) -> DataFrame:
        """Compute the sums using range partitions as chunks, so each group has few chunks.

        An input measured as small is treated as a single chunk. Otherwise the chunks are
        materialized before aggregation, because range boundaries are determined by sampling.
        """
        materialized_df, is_small = store_and_measure(df)
        if is_small:
            return self.in_window(materialized_df)
        partitioned_df = materialized_df.repartitionByRange(
            *self.keys, *self._sort_order()
        )
        chunked_df = materialize(
            partitioned_df.withColumn("_range", F.spark_partition_id())
        )
        return self._across_chunks(
            chunked_df, ["_range"], _RunningSumBuilder.in_window
        ).drop("_range")

    def by_position(self, df: DataFrame, position: str) -> DataFrame:
        """Compute the sums in fixed-width chunks of an integer column, without materializing `df`.

        Sparse positions can produce many chunks, so their totals are accumulated with `by_ranges`.
        """
        chunk = chunk_id(df, position)
        chunked_df = df.withColumn(
            _CHUNK_COLUMN, -chunk if position in self.descending else chunk
        )
        chunk_order = [*self.order[: self.order.index(position)], _CHUNK_COLUMN]
        return self._across_chunks(
            chunked_df, chunk_order, _RunningSumBuilder.by_ranges
        )

    def _across_chunks(
        self, chunked_df: DataFrame, chunk_order: Sequence[str], sum_totals: Callable
    ) -> DataFrame:
        chunk_keys = [*self.keys, *chunk_order]
        chunk_totals = chunked_df.groupBy(*chunk_keys).agg(
            *(F.sum(term).alias(f"{name}_total") for name, term in self.terms.items())
        )
        end_terms = {f"{name}_end": F.col(f"{name}_total") for name in self.terms}
        offsets = {
            f"{name}_start": F.expr(f"{name}_end - {name}_total") for name in self.terms
        }
        offsets_df = (
            sum_totals(replace(self, order=chunk_order, terms=end_terms), chunk_totals)
            .withColumns(offsets)
            .filter(" or ".join(f"{offset} != 0" for offset in offsets))
            .select(*chunk_keys, *offsets)
        )
        summed_df = replace(self, keys=chunk_keys).in_window(
            chunked_df.join(offsets_df, chunk_keys, "left")
        )
        return summed_df.select(
            *chunked_df.drop(*self.terms).columns,
            *(
                F.expr(f"{name} + coalesce({name}_start, 0) as {name}")
                for name in self.terms
            ),
        )

    def _sort_order(self) -> list[Column]:
        return [
            F.desc(name) if name in self.descending else F.asc(name)
            for name in self.order
        ]
