"""Split an ordered table into shards, minimizing the size of the largest shard.

Rows with the same `position` form a group that is never split, and a shard is a contiguous range of
positions. The minimum shard capacity is found by binary search with a greedy feasibility check.

To avoid collecting every group, the search runs on a summary of the table: spans of positions with
their total sizes. A span with multiple groups is assumed to be splittable at any offset, which
gives a lower bound on the capacity. Spark then refines only the spans that contain a cut, and the
search repeats. Once all cuts fall on span boundaries they are feasible, and therefore optimal.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.documents import MAX_LONG, nest_columns, unnest_columns
from touchline.llm.expressions import bucketize
from touchline.runtime import materialize


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    position: Column,
    size: Column,
    span_parts: int = 256,
) -> DataFrame:
    """Add a zero-based `shard` id and a consecutive, zero-based `slot` within each shard.

    `position` is an integer sort key: a text hash co-locates duplicates and shuffles other rows,
    while `doc_id` preserves table order. Null positions form the last group, and a null or negative
    `size` counts as 0. Slots are ordered by position and `doc_id`; duplicate rows get distinct
    slots. Shards are empty only if there are too few groups, or too few after a very large one.

    Each iteration splits a span into at most `span_parts` parts. The summary is refined only around
    the cuts, so its size grows with `num_shards`, which can be up to a few thousand.
    """
    if num_shards < 1 or span_parts < 4:
        raise ValueError("shards must be at least 1, and span_parts at least 4")
    nested_df = materialize(
        nest_columns(
            docs,
            id=F.col("doc_id"),
            position=F.coalesce(position.cast("long"), F.lit(MAX_LONG)),
            size=F.greatest(size.cast("long"), F.lit(0)),
        )
    )
    groups_df = materialize(
        nested_df.groupBy("position").agg(F.sum("size").alias("size"))
    )
    boundaries = _find_shard_boundaries(
        groups_df.filter(F.col("size") > 0), num_shards, span_parts
    )
    sharded_df = _with_slots(
        nested_df.withColumn("shard", bucketize(F.col("position"), boundaries))
    )
    return unnest_columns(sharded_df, shard=F.col("shard"), slot=F.col("slot"))


class _Span(NamedTuple):
    first: int
    last: int
    groups: int
    size: int


class _SpanIndex:
    """Spans indexed by cumulative size. A cut is an offset between spans or in a multi-group span."""

    def __init__(self, spans: Sequence[_Span]):
        self.spans = sorted(spans)
        self.edges = [0, *accumulate(span.size for span in self.spans)]
        self.total = self.edges[-1]

    def span_at(self, offset: int) -> _Span:
        return self.spans[bisect_right(self.edges, offset) - 1]

    def is_edge(self, offset: int) -> bool:
        return self.edges[bisect_left(self.edges, offset)] == offset

    def cuts_around(self, offset: int) -> tuple[int, int]:
        """Return the nearest valid cuts at or before, and at or after, `offset`."""
        offset = min(max(offset, 0), self.total)
        if self.is_edge(offset) or self.span_at(offset).groups > 1:
            return offset, offset
        next_index = bisect_right(self.edges, offset)
        return self.edges[next_index - 1], self.edges[next_index]

    def smallest_capacity(self, num_shards: int) -> int:
        def is_feasible(capacity: int) -> bool:
            offset = 0
            for _ in range(num_shards):
                offset, _ = self.cuts_around(offset + capacity)
            return offset == self.total

        return bisect_left(range(self.total + 1), True, key=is_feasible)

    def cuts(self, num_shards: int) -> list[int]:
        """Return the offsets between shards at the minimum capacity.

        Greedily filling each shard would leave the last ones underfilled. Instead, each shard
        targets an even share of the remainder, clamped so that it and all later shards still fit.
        """
        capacity = self.smallest_capacity(num_shards)
        earliest_cuts = [self.total]
        for _ in range(num_shards - 1):
            earliest_cuts.append(self.cuts_around(earliest_cuts[-1] - capacity)[1])
        cuts = [0]
        for remaining_shards in range(num_shards - 1, 0, -1):
            start = cuts[-1]
            target = start + (self.total - start) // (remaining_shards + 1)
            nearest = min(self.cuts_around(target), key=lambda cut: abs(cut - target))
            lower_bound = max(
                earliest_cuts[remaining_shards], self.cuts_around(start + 1)[1]
            )
            cuts.append(
                min(max(nearest, lower_bound), self.cuts_around(start + capacity)[0])
            )
        return [cut for cut in cuts[1:] if cut < self.total]


def _find_shard_boundaries(
    groups_df: DataFrame, num_shards: int, span_parts: int
) -> list[int]:
    """Return the start position of every shard except the first."""
    spans = _summarize_spans(groups_df, F.lit("all"))
    while True:
        span_index = _SpanIndex(spans)
        cuts = span_index.cuts(num_shards)
        spans_to_split = {
            span_index.span_at(cut) for cut in cuts if not span_index.is_edge(cut)
        }
        if not spans_to_split:
            return [span_index.span_at(cut).first for cut in cuts]
        spans = [
            *(set(spans) - spans_to_split),
            *_split(groups_df, sorted(spans_to_split), span_parts),
        ]


def _split(groups_df: DataFrame, spans: Sequence[_Span], max_parts: int) -> list[_Span]:
    """Split each span into individual groups if it has few, otherwise into equal-width ranges.

    Ranges are only as fine as needed to list their groups in the next iteration, since each
    iteration costs a pass over the data.
    """

    def range_width(span: _Span) -> int:
        num_ranges = min(max_parts, 2 * span.groups // max_parts + 1)
        return (
            1
            if span.groups <= max_parts
            else (span.last - span.first) // num_ranges + 1
        )

    spans_sql = ", ".join(
        f"array({span.last}L, {range_width(span)}L)" for span in spans
    )
    index = bucketize(F.col("position"), [span.first for span in spans]) - 1
    with_span_df = groups_df.withColumn(
        "span", F.get(F.expr(f"array({spans_sql})"), index)
    )
    in_span_df = with_span_df.filter(F.col("position") <= F.col("span")[0])
    return _summarize_spans(
        in_span_df, F.col("span")[0], F.expr("position div span[1]")
    )


def _summarize_spans(groups_df: DataFrame, *keys: Column) -> list[_Span]:
    span = F.struct(F.min("position"), F.max("position"), F.count("*"), F.sum("size"))
    summary_df = groups_df.groupBy(*keys).agg(span.alias("summary"))
    return [_Span(*row.summary) for row in summary_df.collect()]


def _with_slots(df: DataFrame) -> DataFrame:
    """Number the rows of each shard in parallel, with each task sorting one range partition.

    Shards and ranges are both contiguous, so there are fewer (shard, range) pairs than shards plus
    shuffle partitions. This bounds the size of the broadcast offsets table.
    """
    sort_keys = ["position", "id", "origin"]
    partitioned_df = materialize(
        df.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"range": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    running_count = F.sum("rows").over(Window.partitionBy("shard").orderBy("range"))
    offsets_df = (
        partitioned_df.groupBy("shard", "range")
        .agg(F.count("*").alias("rows"), F.min("serial").alias("first"))
        .select(
            "shard",
            "range",
            (running_count - F.col("rows") - F.col("first")).alias("offset"),
        )
    )
    joined_df = partitioned_df.join(F.broadcast(offsets_df), ["shard", "range"])
    return joined_df.withColumn("slot", F.col("serial") + F.col("offset"))
