"""Document quality classifier trained on labeled examples.

The model uses only text statistics as features. It is trained on a bounded sample, takes up a few
kilobytes, and scores documents map-side, without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import apply_in_chunks
from touchline.llm.boosted_trees import FlatTrees, TreeSettings, fit_trees
from touchline.llm.expressions import hash_to_uniform
from touchline.llm.text_statistics import FEATURE_NAMES, text_statistics
from touchline.runtime import materialize

MAX_EXAMPLES = 100_000
THRESHOLD = 0.3


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    settings: TreeSettings = TreeSettings(),
) -> FlatTrees:
    """Train a classifier to predict `labels.quality` (0 or 1) from texts joined on `doc_id`.

    `max_examples` caps the training set, and therefore the broadcast labels and collected features.
    Larger inputs are sampled by a seeded hash of the ID, so the model does not depend on row order
    or partitioning.

    Null labels, null IDs and labels without a matching document are ignored. Each ID yields one
    example, using the mean of its labels and one of its texts. With no examples, every text
    scores 0.5.
    """
    labeled_df = materialize(
        labels.filter(F.isnotnull("quality"))
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .withColumn("draw", hash_to_uniform(F.xxhash64(F.lit(settings.seed), "doc_id")))
    )
    # Sample the rows with the lowest `draw`. Prefilter so that only likely candidates are sorted.
    oversample_size = max_examples + 10 * max_examples**0.5 + 20
    candidates_df = labeled_df.filter(
        F.col("draw") * labeled_df.count() <= oversample_size
    )
    sample_df = candidates_df.orderBy("draw", "doc_id").limit(max_examples)
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .withColumn(
            "statistics", apply_in_chunks(_packed_statistics, F.col("text"), "binary")
        )
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.frombuffer(b"".join(examples["statistics"].to_pylist())).reshape(
        -1, len(FEATURE_NAMES)
    )
    return fit_trees(features, examples["label"].to_numpy(), settings)


def score_quality(
    docs: DataFrame, model: FlatTrees, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (probability of high quality) and `predicted` (1 if `score >= threshold`, else 0).

    Null text is scored as empty, and identical texts get the same score.
    """
    scored_df = docs.withColumn("score", _score(model))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: FlatTrees, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that `score_quality` predicts as high quality, leaving the schema unchanged."""
    return docs.filter(_score(model) >= threshold)


def _score(model: FlatTrees) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_statistics(texts)))

    return apply_in_chunks(score_batch, F.col("text"), "double")


def _packed_statistics(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for row in text_statistics(texts)], pa.binary())
