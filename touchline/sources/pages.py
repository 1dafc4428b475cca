"""Parse a table of fetched pages into tables of text cells.

Pages are parsed in the scan stage. Only the extracted cells, a small fraction of the data, are
shuffled to deduplicate or to select the latest fetch.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import trimmed
from touchline.runtime import limit_arrow_batches
from touchline.sources.layouts import LAYOUT_PARSERS
from touchline.sources.markup import Page, TagCache

COLUMNS_BY_KIND = {
    "results": ["home_team", "away_team", "home_score", "away_score", "link"],
    "stats": ["label", "home_value", "away_value"],
    "standings": [
        "rank",
        "team_name",
        "matches_played",
        "wins",
        "draws",
        "losses",
        "goals",
        "goal_difference",
        "points",
    ],
    "values": ["team", "avg_age", "market_value_avg", "market_value_total"],
}


def parse_pages(
    pages_df: DataFrame, parsers: Mapping[str, Callable] = LAYOUT_PARSERS
) -> DataFrame:
    """Replace `html` with `rows`, the cells extracted by the parser for the page's `kind`.

    `rows` is null for a failed fetch, an unknown kind or a missing table. Pages are sent to
    Python in small batches, so worker memory usage is independent of partition size.
    """
    limit_arrow_batches(pages_df.sparkSession)
    passthrough_schema = pages_df.drop("html").schema

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = TagCache()
        for batch in batches:
            rows = [
                (
                    parsers[kind](Page(markup.as_py(), cache))
                    if kind in parsers and markup.is_valid
                    else None
                )
                for kind, markup in zip(batch["kind"].to_pylist(), batch["html"])
            ]
            rows_array = pa.array(rows, pa.list_(pa.list_(batch["html"].type)))
            yield batch.drop_columns("html").append_column("rows", rows_array)

    return _on_all_cores(pages_df).mapInArrow(
        parse_batches, f"{passthrough_schema.toDDL()}, rows array<array<string>>"
    )


def explode_page_rows(parsed_df: DataFrame, kind: str) -> DataFrame:
    """Explode parsed pages of the given `kind` into one row of trimmed cells per row element.

    `pos` is the element's 1-based position on its page.
    """
    page_columns = parsed_df.drop("rows", "kind").columns
    cell_columns = [
        trimmed(F.get("cells", i)).alias(name)
        for i, name in enumerate(COLUMNS_BY_KIND[kind])
    ]
    return (
        parsed_df.filter(F.col("kind") == kind)
        .select(*page_columns, F.posexplode_outer("rows").alias("index", "cells"))
        .filter(F.col("cells").isNotNull())
        .select(*page_columns, (F.col("index") + 1).alias("pos"), *cell_columns)
    )


def extract_rows(pages_df: DataFrame, kind: str, keep: Sequence[str]) -> DataFrame:
    """Extract text rows from every fetch of `kind`, with `page_id` and the `keep` columns."""
    filtered_df = pages_df.filter(F.col("kind") == kind).select(
        "page_id", "kind", *keep, "html"
    )
    rows_df = explode_page_rows(
        parse_pages(filtered_df).dropDuplicates(["page_id"]), kind
    )
    return rows_df.select("page_id", "pos", *keep, *COLUMNS_BY_KIND[kind])


def _on_all_cores(pages_df: DataFrame) -> DataFrame:
    """Repartition a batch scan only if it has too few partitions to keep the cores busy."""
    parallelism = pages_df.sparkSession.sparkContext.defaultParallelism
    if pages_df.isStreaming or 2 * pages_df.rdd.getNumPartitions() > parallelism:
        return pages_df
    return pages_df.repartition(parallelism, "page_id")
