"""Resampling of data sources to target mixture weights using Poisson sampling.

A source's sampling rate is its target size divided by its actual size. The number of copies of each
document follows a Poisson distribution with that mean. Sampling is driven by a hash of the
document, so it needs no coordination and is deterministic across task retries and reruns.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import nest_columns, text_or_empty, unnest_columns
from touchline.llm.expressions import hash_to_uniform
from touchline.operators.skew import broadcast_if_small, broadcast_or_salted_join
from touchline.runtime import get_chunk_rows, materialize, get_shuffle_partitions


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    scale: float = 1.0,
    size: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Resample and shuffle documents so that each `source` gets its target share of the output.

    `weights` are relative. Sources missing from `weights` are dropped, and sources with no
    documents are ignored. By default, a source's weight is its size raised to `exponent`, which
    rebalances large and small sources. The expected output size is `scale` times the input size.
    Both are measured by `size`, which defaults to the text's UTF-8 byte length plus one.

    Adds the source's `rate`, the document's `n_copies`, a zero-based `copy` index, and the
    `shuffle_key` that sorts rows across and within partitions. A null source is treated as its own
    source, and null text as empty. Rows with the same `doc_id` and text get the same number of
    copies, unless their count exceeds `spark.touchline.chunkRows`, in which case each input
    partition samples them independently.
    """
    if not all(0 <= value < math.inf for value in (scale, *(weights or {}).values())):
        raise ValueError("weights and scale must be finite and not negative")
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    keyed_df = nest_columns(
        docs,
        source=_null_safe_source_key(F.col("source")),
        size=F.octet_length(text_or_empty()) + 1 if size is None else size,
        draw=F.xxhash64(F.lit(seed), "doc_id", text_or_empty()),
    )
    key_stats_df = materialize(
        keyed_df.groupBy("source", "draw").agg(
            F.count("*").alias("rows"), F.sum("size").alias("size")
        )
    )
    rates_df = _compute_sampling_rates(key_stats_df, weights, exponent, scale)
    keyed_df = _salt_hot_keys(keyed_df, key_stats_df)
    sampled_df = (
        broadcast_or_salted_join(
            keyed_df, rates_df, ["source"], salt=F.pmod("draw", F.lit(num_partitions))
        )
        .withColumn(
            "n_copies", poisson_quantile(hash_to_uniform(F.col("draw")), F.col("rate"))
        )
        .select(
            "*",
            F.posexplode(F.array_repeat(F.lit(0), "n_copies")).alias("copy", "unused"),
        )
        .withColumn("shuffle_key", hash_to_uniform(F.xxhash64("draw", "copy")))
    )
    # The keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    partition_id = F.floor(F.col("shuffle_key") * num_partitions).cast("int")
    shuffled_df = sampled_df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("shuffle_key")
    output_cols = ("rate", "n_copies", "copy", "shuffle_key")
    return unnest_columns(shuffled_df, **{name: F.col(name) for name in output_cols})


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least `probability`.

    PMF terms are computed in log space because the first ones underflow for a mean above 745. The
    search is truncated where the remaining tail probability is negligible at double precision.
    """

    def make_state(count: Column, log_pmf: Column, previous_cdf: Column) -> Column:
        cdf = previous_cdf + F.exp(log_pmf)
        return F.struct(
            count.alias("count"), log_pmf.alias("log_term"), cdf.alias("reached")
        )

    def update_state(acc: Column, count: Column) -> Column:
        next_state = make_state(
            count, acc["log_term"] + F.log(mean / count), acc["reached"]
        )
        return F.when(acc["reached"] >= probability, acc).otherwise(next_state)

    counts = F.sequence(F.lit(1), (mean + 10 * F.sqrt(mean) + 20).cast("int"))
    return F.aggregate(counts, make_state(F.lit(0), -mean, F.lit(0.0)), update_state)[
        "count"
    ]


def _salt_hot_keys(df: DataFrame, key_stats_df: DataFrame) -> DataFrame:
    """Salt the `draw` of heavily duplicated rows to avoid skewing both the mixture and a task."""
    hot_keys_df = key_stats_df.filter(F.col("rows") > get_chunk_rows(df.sparkSession))
    if hot_keys_df.isEmpty():
        return df
    with_origin_df = df.withColumn("origin", F.spark_partition_id())
    joined_df = with_origin_df.join(
        broadcast_if_small(hot_keys_df.drop("size")), ["source", "draw"], "left"
    )
    salted_draw = F.when(F.isnull("rows"), F.col("draw")).otherwise(
        F.xxhash64("draw", "origin")
    )
    return joined_df.withColumn("draw", salted_draw).select(*df.columns)


def _compute_sampling_rates(
    key_stats_df: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    scale: float,
) -> DataFrame:
    if weights is None:
        weight = F.pow("size", F.lit(exponent))
    else:
        source_keys = F.transform(
            F.lit(list(weights)).cast("array<string>"), _null_safe_source_key
        )
        values = F.lit([float(value) for value in weights.values()]).cast(
            "array<double>"
        )
        weight = F.try_element_at(
            F.map_from_arrays(source_keys, values), F.col("source")
        )
    sizes_df = key_stats_df.groupBy("source").agg(
        F.sum("size").cast("double").alias("size")
    )
    sources_df = materialize(
        sizes_df.withColumn("weight", F.when(F.col("size") > 0, weight))
    )
    (size_per_weight,) = sources_df.agg(
        F.try_divide(F.sum("size"), F.sum("weight"))
    ).first()
    rate = F.try_divide(
        F.col("weight") * (scale * (size_per_weight or 0.0)), F.col("size")
    )
    return sources_df.select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def _null_safe_source_key(source: Column) -> Column:
    """Return a join key that treats null as a distinct value."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))
