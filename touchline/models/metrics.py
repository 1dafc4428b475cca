"""Model evaluation metrics. Each is a single aggregation, optionally grouped by `by` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.domain import FINISH_CLASSES

_CLASSES = range(len(FINISH_CLASSES))
_CLASS_METRIC_NAMES = ("precision", "recall", "f1")


def classification_scores(
    scored_df: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Evaluate `prediction` against `target`, returning one row per group. 0/0 is treated as 0.

    `confusion` is the flattened confusion matrix, indexed by 3 * target + prediction. `classes`
    holds each class's support, predicted count, true positives (`hits`), precision, recall and F1.
    `macro_` metrics average over the classes present in the targets or predictions, and
    `weighted_` metrics are weighted by support. `extra_aggs` adds further named aggregates.
    """
    cell_idx = len(_CLASSES) * F.col("target") + F.col("prediction")
    confusion = F.array(*(F.count_if(cell_idx == i) for i in range(len(_CLASSES) ** 2)))
    confusion_df = scored_df.groupBy(*by).agg(
        confusion.alias("confusion"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )

    def sum_over_classes(value_fn) -> Column:
        return F.aggregate(
            "classes", F.lit(0.0), lambda acc, line: acc + value_fn(line)
        )

    support = sum_over_classes(lambda line: line["support"])
    num_present = sum_over_classes(lambda line: _is_class_present(line).cast("int"))
    averages = {
        "accuracy": _safe_divide(sum_over_classes(lambda line: line["hits"]), support)
    }
    for metric in _CLASS_METRIC_NAMES:
        averages[f"macro_{metric}"] = _safe_divide(
            sum_over_classes(lambda line: line[metric]), num_present
        )
        weighted_sum = sum_over_classes(lambda line: line[metric] * line["support"])
        averages[f"weighted_{metric}"] = _safe_divide(weighted_sum, support)
    class_metrics_df = confusion_df.withColumn(
        "classes", F.array(*map(_class_metrics_struct, _CLASSES))
    )
    return class_metrics_df.withColumns(
        {"scored_rows": support.cast("bigint"), **averages}
    )


def class_scores(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and class, including absent classes, with group-level metrics."""
    metrics_df = classification_scores(scored_df, by)
    return metrics_df.select(
        *by, F.inline("classes"), "accuracy", "macro_f1", "weighted_f1"
    )


def classification_report(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a scikit-learn-style report: one row per class present, plus three summary rows."""

    def build_row(name: Column, metrics: Sequence[Column], support: Column) -> Column:
        metric_cols = (
            metric.cast("double").alias(label)
            for label, metric in zip(_CLASS_METRIC_NAMES, metrics)
        )
        return F.struct(
            name.cast("string").alias("line"), *metric_cols, support.alias("support")
        )

    num_rows = F.col("scored_rows")
    class_rows = F.transform(
        F.filter("classes", _is_class_present),
        lambda stats: build_row(
            stats["target"],
            [stats[metric] for metric in _CLASS_METRIC_NAMES],
            stats["support"],
        ),
    )
    summary_rows = F.array(
        build_row(
            F.lit("accuracy"), [F.lit(None), F.lit(None), F.col("accuracy")], num_rows
        ),
        build_row(
            F.lit("macro avg"),
            [F.col(f"macro_{metric}") for metric in _CLASS_METRIC_NAMES],
            num_rows,
        ),
        build_row(
            F.lit("weighted avg"),
            [F.col(f"weighted_{metric}") for metric in _CLASS_METRIC_NAMES],
            num_rows,
        ),
    )
    metrics_df = classification_scores(scored_df, by)
    return metrics_df.select(*by, F.inline(F.concat(class_rows, summary_rows)))


def calibration(
    scored_df: DataFrame, probability_cols: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compare predicted probability with observed frequency per class and probability `band`."""
    prob = F.col("chance")
    outcome = (F.col("target") == F.col("class")).cast("double")
    bin_idx = F.least(F.floor(prob * num_bins), F.lit(num_bins - 1)).cast("int")
    return (
        scored_df.select(
            "target", F.posexplode(F.array(*probability_cols)).alias("class", "chance")
        )
        .filter(prob.isNotNull())
        .groupBy("class", bin_idx.alias("band"))
        .agg(
            F.count("*").alias("teams"),
            F.avg(prob).alias("mean_probability"),
            F.avg(outcome).alias("observed_share"),
            F.avg((prob - outcome) ** 2).alias("brier_score"),
        )
        .withColumnRenamed("class", "target")
    )


def regression_metrics(
    scored_df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `scored_rows`, mean absolute error and R-squared over rows with a prediction.

    R-squared may be negative. It is null if the label has zero variance.
    """
    error = F.col(label_col).cast("double") - F.col(prediction_col)
    return (
        scored_df.filter(F.isnotnull(prediction_col))
        .groupBy(*by)
        .agg(
            F.count("*").alias("scored_rows"),
            F.avg(F.abs(error)).alias("mae"),
            (1 - F.try_divide(F.avg(error * error), F.var_pop(label_col))).alias("r2"),
        )
    )


def with_group_placeholders(
    scored_df: DataFrame, by: str, values: Sequence
) -> DataFrame:
    """Add an otherwise null row for each value of `by`, so that empty groups are still reported."""
    placeholders_df = scored_df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(values))).alias(by)
    )
    return scored_df.unionByName(placeholders_df, allowMissingColumns=True)


def _class_metrics_struct(label: int) -> Column:
    def get_count(target: int, prediction: int) -> Column:
        return F.col("confusion")[len(_CLASSES) * target + prediction]

    support = sum(get_count(label, other) for other in _CLASSES)
    predicted = sum(get_count(other, label) for other in _CLASSES)
    true_positives = get_count(label, label)
    return F.struct(
        F.lit(label).alias("target"),
        support.alias("support"),
        predicted.alias("predicted"),
        true_positives.alias("hits"),
        _safe_divide(true_positives, predicted).alias("precision"),
        _safe_divide(true_positives, support).alias("recall"),
        _safe_divide(2 * true_positives, predicted + support).alias("f1"),
    )


def _is_class_present(line: Column) -> Column:
    return line["support"] + line["predicted"] > 0


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
