"""DataFrame cleaning: casts with reject reasons, percentages, column synonyms and null handling."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.domain import SIDES, side_column
from touchline.functions.text import nan_to_null, percent, trimmed

# Source column names for each statistic, in order of precedence.
COLUMN_SYNONYMS = {
    "score": ("score", "goals"),
    "xg": ("xg",),
    "possession": ("possession", "poss"),
    "corners": ("corners", "corner"),
    "yellow_cards": ("yellow_cards", "yellows"),
}


class ValidationResult(NamedTuple):
    """Successfully cast rows, and rejected rows with their reject reason and raw values."""

    accepted: DataFrame
    rejected: DataFrame


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({column: trimmed(column) for column in columns})


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns, evaluating each expression only once.

    Predicate pushdown inlines a column's expression into every filter on it, which would parse the
    text repeatedly. A generator acts as an optimizer barrier, even if it emits a single row.
    """
    row = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", F.inline(F.array(row)))


def first_reject_reason(failures: Mapping[str, Column]) -> Column:
    """Return the first reason whose failure condition is true, or null if there is none."""
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in failures.items())
    )


def cast_or_reject(
    df: DataFrame, raw_columns: Sequence[str], casts: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Replace the string `raw_columns` with typed columns, rejecting a row if any cast fails.

    `casts` maps each reject reason to the columns that trigger it when null. Rejected rows are kept
    with null typed columns, their first `reject_reason`, and the raw values as JSON in `raw_cells`.
    """
    cast_exprs = {
        name: expr for group in casts.values() for name, expr in group.items()
    }
    typed_df = with_columns_evaluated_once(
        df, {f"_{name}": expr for name, expr in cast_exprs.items()}
    )
    reject_reason = F.coalesce(
        *(
            F.when(F.isnull(f"_{name}"), reason)
            for reason, group in casts.items()
            for name in group
        )
    )
    is_accepted = F.isnull("reject_reason")
    return typed_df.withColumn("reject_reason", reject_reason).select(
        *df.drop(*raw_columns, *cast_exprs).columns,
        *(F.when(is_accepted, F.col(f"_{name}")).alias(name) for name in cast_exprs),
        "reject_reason",
        F.when(~is_accepted, F.to_json(F.struct(*raw_columns))).alias("raw_cells"),
    )


def filter_accepted_rows(df: DataFrame) -> DataFrame:
    """Return the rows without a `reject_reason`."""
    return df.filter(F.isnull("reject_reason")).drop("reject_reason", "raw_cells")


def split_rejects(df: DataFrame, keys: Sequence[str]) -> ValidationResult:
    """Split rows into accepted and rejected. Rejected rows retain the `keys` columns."""
    rejected_df = df.filter(F.isnotnull("reject_reason"))
    return ValidationResult(
        filter_accepted_rows(df),
        rejected_df.select(*keys, "reject_reason", "raw_cells"),
    )


def normalize_percent(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse percentage strings into numbers from 0 to 100."""
    return df.withColumns({column: percent(column) for column in columns})


def detect_percent_columns(df: DataFrame) -> list[str]:
    """Return the prefixes of the `_home` string columns that contain a `%` in any row."""
    candidates = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name.endswith("_home")
    ]
    if not candidates:
        return []
    flags = df.agg(*(F.bool_or(df[name].contains("%")) for name in candidates)).first()
    return [
        name.removesuffix("_home")
        for name, has_percent in zip(candidates, flags)
        if has_percent
    ]


def unpivot_percent_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot to one row per input row and percent statistic, with numeric home and away values."""

    def build_stat_struct(prefix: str) -> Column:
        away = (
            percent(f"{prefix}_away") if f"{prefix}_away" in df.columns else F.lit(None)
        )
        return F.struct(F.lit(prefix), percent(f"{prefix}_home"), away.cast("double"))

    stat_structs = F.array(*map(build_stat_struct, detect_percent_columns(df)))
    schema = "array<struct<statistic string, home_percent double, away_percent double>>"
    return df.select(*keys, F.inline(stat_structs.cast(schema)))


def harmonize_columns(
    df: DataFrame,
    keep_columns: Sequence[str],
    synonyms: Mapping[str, Sequence[str]] = COLUMN_SYNONYMS,
) -> DataFrame:
    """Select `keep_columns` and each statistic's home and away columns under canonical names.

    A source column may be named `<synonym>_<side>` or `<side>_<synonym>`. The first candidate
    found in the schema is used for all rows.
    """
    stat_columns = []
    for prefix, names in synonyms.items():
        for side in SIDES:
            candidates = [
                c for name in names for c in (f"{name}_{side}", f"{side}_{name}")
            ]
            present = [candidate for candidate in candidates if candidate in df.columns]
            if not present:
                raise ValueError(
                    f"no column for {prefix} of the {side} side; tried {candidates}"
                )
            stat_columns.append(F.col(present[0]).alias(side_column(prefix, side)))
    return nans_to_null(df.select(*keep_columns, *stat_columns))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in `columns`, using a filter that supports predicate pushdown."""
    dtypes = dict(df.dtypes)
    is_complete = F.lit(True)
    for column in columns:
        is_complete &= F.isnotnull(column)
        if dtypes[column] in ("double", "float"):
            is_complete &= ~F.isnan(column)
    return df.filter(is_complete)
