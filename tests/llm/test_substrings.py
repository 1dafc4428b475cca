"""Test substring deduplication against a single-pass reference that tracks seen windows in a set."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.helpers import read_input, records
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    generate_text,
    split_words,
    table,
    with_conflicting_columns,
)
from touchline.llm import jobs, substrings, word_windows
from touchline.llm.substrings import remove_repeated_passages
from touchline.runtime import CHUNK_ROWS_CONF


def reference_removed_positions(rows, window):
    """Return the word positions to remove for each distinct (doc_id, text) pair."""

    def sort_key(row):
        version = xxhash.xxh64_intdigest((row[1] or "").encode(), 42) ^ 2**63
        return row[0] is None, row[0] or 0, version

    seen, removed = set(), {}
    for row in sorted(set(rows), key=sort_key):
        words, removed[row] = split_words(row[1]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed[row].update(range(start, start + window))
            seen.add(ngram)
    return removed


def assert_matches_reference(spark, rows, window, **options):
    docs = with_conflicting_columns(
        table(spark, rows).selectExpr("*", "text AS original"), "cut", "n_removed"
    )
    actual = records(remove_repeated_passages(docs, window, **options))
    assert Counter((row["doc_id"], row["original"]) for row in actual) == Counter(rows)
    assert_conflicting_columns_preserved(actual)
    expected = reference_removed_positions(rows, window)
    for row in actual:
        removed = expected[row["doc_id"], row["original"]]
        spans = (
            range(span["start"], span["start"] + span["length"])
            for span in row["removed_spans"]
        )
        assert [position for span in spans for position in span] == sorted(removed)
        assert row["n_removed"] == len(removed)
        words = enumerate(split_words(row["original"]))
        assert split_words(row["text"]) == [
            word for pos, word in words if pos not in removed
        ]
        assert removed or row["text"] == row["original"]


def test_matches_reference_for_edge_cases_and_passages_near_window_length(spark):
    passage = split_words(generate_text("shared", 70))
    overlapping_rows = [
        (
            1000 + seed,
            f"{generate_text(seed + 10, 40)}\t{' '.join(passage[:length])}\n{generate_text(-seed, 30)}",
        )
        for seed, length in enumerate([19, 19, 20, 20, 21, 70, 70, 55])
    ]
    assert_matches_reference(spark, make_edge_case_rows() + overlapping_rows, 20)


@pytest.mark.parametrize("window", [1, 7])
def test_small_buckets_with_duplicates_and_common_phrase(spark, window):
    rng = random.Random(window)
    rows = [(seed, generate_text(seed, 25, vocabulary=6)) for seed in range(60)]
    rows += [
        (100 + n, f"{generate_text(n, 9)} one two three four {generate_text(-n, 9)}")
        for n in range(150)
    ]
    rows += [(rng.randrange(500), generate_text("copy", 30)) for _ in range(100)]
    assert_matches_reference(spark, rows, window, bucket_bytes=600)


@pytest.mark.parametrize("text, n_removed", [(None, 0), ("a b c a b c d", 3)])
def test_identical_rows_do_not_cause_partition_skew(spark, configure, text, n_removed):
    configure({CHUNK_ROWS_CONF: 100, "spark.sql.adaptive.enabled": False})
    duplicates_df = spark.range(6000, numPartitions=32).select(
        F.lit(None).cast("long").alias("doc_id"),
        F.lit(text).cast("string").alias("text"),
    )
    result_df = remove_repeated_passages(duplicates_df, 3)
    partition_counts = (
        result_df.groupBy(F.spark_partition_id(), "n_removed").count().collect()
    )
    sizes = [row["count"] for row in partition_counts]
    assert {row.n_removed for row in partition_counts} == {n_removed}
    assert sum(sizes) == 6000 and max(sizes) < 2000


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ta  b\nc y\n\nz a b c\n"),
        (3, " a b c "),
        (4, "A b c"),
    ]
    texts = (
        remove_repeated_passages(table(spark, rows), 3)
        .select("doc_id", "text")
        .collect()
    )
    assert dict(texts) == {1: "a b c", 2: " x\ty\n\nz", 3: "", 4: "A b c"}


def make_batch(texts):
    return pa.record_batch(
        {"id": range(len(texts)), "version": [0] * len(texts), "text": texts}
    )


def test_hash_collisions_do_not_cause_false_duplicates(monkeypatch):
    monkeypatch.setattr(word_windows, "_scrambled", np.zeros_like)
    windows = word_windows.Windows.of_documents(make_batch(["a b c", "b c d a b"]), 2)
    first_occurrences, repeats = windows.firsts_and_repeats()
    assert (first_occurrences.tolist(), repeats.tolist()) == ([0, 1, 3, 4], [2, 5])


def test_super_kmers_replicate_each_word_about_three_times():
    windows = word_windows.Windows.of_documents(
        make_batch([generate_text(1, 20_000)]), 20
    )
    first_occurrences, _ = windows.firsts_and_repeats()
    kmers = windows.passages(
        first_occurrences,
        windows.minimisers(first_occurrences, windows.word_hashes(), 4),
    )
    assert 2.8 < kmers.places["length"].sum() / 20_000 < 3.4


def test_redistributes_windows_from_skewed_buckets():
    phrase = " ".join(f"stock{number}" for number in range(12))
    docs = make_batch(
        [
            f"{generate_text(seed, 8)} {phrase} {generate_text(-seed, 8)}"
            for seed in range(1000)
        ]
    )

    def max_load_fraction(skew_bitmap):
        (packed_batch,) = substrings._ShufflePlan(
            20, 2**20, 64, b"", skew_bitmap
        ).packs([docs])
        span_arrays = (
            np.frombuffer(buf, word_windows.SPAN_DTYPE)
            for buf in packed_batch["places"].to_pylist()
        )
        window_counts = [np.sum(spans["length"] - 19) for spans in span_arrays]
        return max(window_counts) / sum(window_counts)

    assert max_load_fraction(b"\x00" * 8) > 0.2
    assert max_load_fraction(b"\xff" * 8) < 0.03


def test_handles_empty_table_and_empty_documents(spark):
    assert remove_repeated_passages(table(spark, [])).count() == 0
    assert_matches_reference(spark, [(1, None), (2, "")], 20)


def test_substring_dedup_job_matches_reference(spark, sample_data):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_input(sample_data, "documents")
    ]
    expected = []
    for (doc_id, text), removed in reference_removed_positions(rows, 20).items():
        words = split_words(text)
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        digest = hashlib.sha256(deduplicated_text.encode()).hexdigest()
        expected.append((doc_id, len(words), len(removed), digest))
    assert sorted(jobs.substring_dedup(spark, sample_data).collect()) == expected
