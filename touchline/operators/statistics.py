"""Pivot statistic lines (`label`, `home_value`, `away_value`) into one typed row per match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.domain import SIDES, STATISTIC_COLUMNS, STATISTICS
from touchline.functions.text import to_decimal, to_integer, trimmed
from touchline.operators.cleaning import (
    cast_or_reject,
    first_reject_reason,
    trim_columns,
    with_columns_evaluated_once,
)

VALUE_COLUMNS = ["home_value", "away_value"]
_PARSERS_BY_TYPE = {"double": to_decimal, "int": to_integer, "string": F.col}


def label_to_stem(label: Column, home_value: Column, away_value: Column) -> Column:
    """Map a trimmed label to its column stem, or null if it is untracked or a value is missing."""
    stem = first_reject_reason(
        {statistic.stem: label == statistic.label for statistic in STATISTICS}
    )
    return F.when(home_value.isNotNull() & away_value.isNotNull(), stem)


def map_stat_labels(lines: DataFrame) -> DataFrame:
    """Trim `label` and add the result of `label_to_stem` as `statistic`."""
    stem = label_to_stem(*map(F.col, ["label", *VALUE_COLUMNS]))
    return with_columns_evaluated_once(
        trim_columns(lines, ["label"]), {"statistic": stem}
    )


def filter_stat_labels(lines: DataFrame) -> DataFrame:
    """Return trimmed lines with a tracked label and both values, adding the stem as `statistic`."""
    return trim_columns(
        map_stat_labels(lines).filter(F.isnotnull("statistic")), VALUE_COLUMNS
    )


def build_pivot_aggregates() -> list[Column]:
    """Build the aggregates over `map_stat_labels` output that `expand_pivot_aggregates` needs.

    All of them use `max`, so duplicates, ordering and batching do not affect the result, and the
    aggregation state has a fixed size regardless of how many lines a match has.
    """
    line_struct = F.struct("fetch_id", "pos", *VALUE_COLUMNS)
    return [
        F.max("fetch_id").alias("fetch_id"),
        F.max(F.when(F.isnotnull("label"), F.col("fetch_id"))).alias("_labelled_fetch"),
        *(
            F.max(F.when(F.col("statistic") == s.stem, line_struct)).alias(s.stem)
            for s in STATISTICS
        ),
    ]


def expand_pivot_aggregates(aggregated: DataFrame) -> DataFrame:
    """Expand `build_pivot_aggregates` results into one string column per statistic and side.

    Only values from the latest fetch are used. `has_labels` indicates whether that fetch had any
    labelled line, tracked or not.
    """
    stems = [statistic.stem for statistic in STATISTICS]

    def get_latest_value(stem: str, side: str) -> Column:
        is_latest_fetch = F.col(f"{stem}.fetch_id") == F.col("fetch_id")
        return F.when(is_latest_fetch, trimmed(f"{stem}.{side}_value")).alias(
            f"{stem}_{side}"
        )

    return aggregated.select(
        *aggregated.drop("_labelled_fetch", *stems).columns,
        F.coalesce(F.col("_labelled_fetch") == F.col("fetch_id"), F.lit(False)).alias(
            "has_labels"
        ),
        *(get_latest_value(stem, side) for stem in stems for side in SIDES),
    )


def pivot_match_stats(lines: DataFrame, every_fetch: bool = False) -> DataFrame:
    """Pivot each match's latest fetch into one wide row of strings.

    With `every_fetch`, return one row per match and fetch instead. If a label repeats within a
    fetch, the last line that has both values is used.
    """
    keys = (
        ["match_id", F.col("fetch_id").alias("_fetch")] if every_fetch else ["match_id"]
    )
    return expand_pivot_aggregates(
        map_stat_labels(lines).groupBy(*keys).agg(*build_pivot_aggregates())
    ).drop("_fetch")


def fill_missing_stats(pivoted: DataFrame) -> DataFrame:
    """Fill missing statistics with default strings on both sides and count them in `defaulted`."""
    missing_count = sum(
        F.isnull(f"{statistic.stem}_home").cast("int") for statistic in STATISTICS
    )
    filled_columns = {
        f"{statistic.stem}_{side}": F.coalesce(
            f"{statistic.stem}_{side}", F.lit(statistic.default)
        )
        for statistic in STATISTICS
        for side in SIDES
    }
    return pivoted.withColumns({"defaulted": missing_count, **filled_columns})


def cast_match_stats(pivoted: DataFrame) -> DataFrame:
    """Fill defaults and cast statistics. `reject_reason` is the first invalid statistic's stem."""
    casts = {
        s.stem: {
            f"{s.stem}_{side}": _PARSERS_BY_TYPE[s.data_type](f"{s.stem}_{side}")
            for side in SIDES
        }
        for s in STATISTICS
    }
    return cast_or_reject(fill_missing_stats(pivoted), STATISTIC_COLUMNS, casts)
