"""Tests for the quality classifier against held-out labels and a reference tree traversal."""

import zlib

import numpy as np
import pytest

from tests.helpers import read_input, records
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from touchline.llm import jobs, quality_classifier
from touchline.llm.boosted_trees import TreeSettings, fit_trees
from touchline.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_classifier,
    score_quality,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_trees_learn_circular_boundary_and_match_reference_traversal():
    points = np.random.default_rng(0).normal(size=(3000, 3))
    is_inside = np.hypot(points[:, 0], points[:, 1]) < 1.2
    model = fit_trees(points[:2000], is_inside[:2000].astype(float), TreeSettings())
    scores = model.probabilities(points[2000:])
    assert np.mean((scores > 0.5) == is_inside[2000:]) > 0.96

    for point, score in zip(points[2000:2020], scores):
        margin = model.prior
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if point[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_single_stump_matches_hand_computed_values():
    """With a prior of 0.5, each leaf's absolute gradient sum is 2 x 0.5 and Hessian sum is 2 x 0.25."""
    settings = TreeSettings(trees=1, depth=1, learning_rate=0.3)
    model = fit_trees(
        np.array([[1.0], [2.0], [6.0], [7.0]]), np.array([0, 0, 1, 1.0]), settings
    )
    assert (model.prior, model.thresholds.item()) == (0, 4)
    assert model.leaves[0] == pytest.approx([-0.2, 0.2])


def test_handles_edge_case_rows_and_labels_with_capped_training_sample(
    spark, monkeypatch
):
    # Simulate low-quality text by appending symbols to each word.
    texts = [
        generate_text(n, 40 + n).replace(" ", " " if n % 3 else "$$$ ")
        for n in range(150)
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 1000))
    train_labels = [(1000 + seed, int(seed % 3 > 0)) for seed in range(120)]
    labels_df = make_labels_df(
        spark,
        train_labels + [(None, 1), (-30, 0), (-20, None), (7, 0), (7, 1), (99, 0)],
    )
    sample_sizes = []

    def fit_trees_spy(examples, *args):
        sample_sizes.append(len(examples))
        return fit_trees(examples, *args)

    monkeypatch.setattr(quality_classifier, "fit_trees", fit_trees_spy)
    docs = with_conflicting_columns(table(spark, rows), "score", "label", "quality")
    model = fit_quality_classifier(docs, labels_df, max_examples=80)
    refit_model = fit_quality_classifier(
        table(spark, rows[::-1], 5), labels_df, max_examples=80
    )
    assert sample_sizes == [80, 80] and np.array_equal(model.leaves, refit_model.leaves)

    scored_rows = records(score_quality(docs, model))
    assert_conflicting_columns_preserved(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    predictions = {row["doc_id"]: row["predicted"] for row in scored_rows}
    assert all(predictions[1000 + seed] == (seed % 3 > 0) for seed in range(120, 150))
    assert drop_low_quality(docs, model).count() == sum(
        row["predicted"] for row in scored_rows
    )


def test_scores_default_to_one_half_without_training_data(spark):
    model = fit_quality_classifier(table(spark, []), make_labels_df(spark, []))
    assert {
        row.score
        for row in score_quality(table(spark, make_edge_case_rows()), model).collect()
    } == {0.5}
    assert records(score_quality(table(spark, []), model)) == []


def test_job_is_accurate_on_holdout_without_label_leakage(spark, sample_data, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    labels = {
        row["doc_id"]: row["quality"] for row in read_input(sample_data, "labels")
    }
    rows = sorted(jobs.quality_scores(spark, sample_data).collect())
    assert len(rows) == len(read_input(sample_data, "documents"))
    assert all(
        (r.held_out, r.predicted) == (is_held_out(r.doc_id), r.score >= 0.3)
        for r in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9

    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels.items()
    ]
    make_labels_df(spark, flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_data}/documents.parquet")
    assert sorted(jobs.quality_scores(spark, str(tmp_path)).collect()) == rows
