"""Test winnowing against a brute-force reference that hashes every n-gram and scans every window."""

from functools import reduce

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.helpers import records
from tests.llm import corpus
from tests.llm.corpus import make_edge_case_rows, generate_text, split_words, table
from touchline.llm.winnowing import (
    format_fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    winnow,
)


def reference_fingerprint(text, ngram_size, window_size):
    def update_hash(acc, word):
        return (acc << 1 | acc >> 63) % 2**64 ^ xxhash.xxh64_intdigest(
            word.encode(), 42
        )

    words = split_words(text)
    if not words:
        return []
    words += [""] * (ngram_size - len(words))
    unsigned = (
        reduce(update_hash, words[pos : pos + ngram_size], 0)
        for pos in range(len(words) - ngram_size + 1)
    )
    hashes = [(value + 2**63) % 2**64 - 2**63 for value in unsigned]
    starts = range(max(len(hashes) - window_size + 1, 1))
    windows = (range(len(hashes))[start : start + window_size] for start in starts)
    min_positions = {
        min(window, key=lambda pos: (hashes[pos], -pos)) for window in windows
    }
    return [{"hash": hashes[pos], "position": pos} for pos in sorted(min_positions)]


@pytest.mark.parametrize("gram, window", [(5, 8), (1, 1), (2, 7), (12, 3)])
def test_matches_reference_for_edge_cases_and_hash_ties(spark, gram, window):
    rows = make_edge_case_rows() + [
        (length, generate_text(length, length, vocabulary=3)) for length in range(1, 40)
    ]
    docs = corpus.with_conflicting_columns(table(spark, rows), "fingerprint")
    fingerprints_df = fingerprint_documents(docs, gram, window)
    actual = records(fingerprints_df)
    corpus.assert_no_python_udfs(fingerprints_df)
    corpus.assert_conflicting_columns_preserved(actual)
    assert len(actual) == len(rows)
    for row in actual:
        assert row["fingerprint"] == reference_fingerprint(row["text"], gram, window)


def test_locates_twelve_word_overlaps_and_ignores_four_word_overlaps(spark):
    def pad_passage(passage, tag, prefix_length):
        return " ".join(
            [*(f"{tag}{n}" for n in range(prefix_length)), *passage, f"{tag}end"]
        )

    pairs = [
        (length, pad_passage(passage, "a", 30), pad_passage(passage, "b", 17))
        for seed in range(100)
        for length in (4, 12)
        for passage in [[f"{seed}-{number}" for number in range(length)]]
    ]
    pairs_df = spark.createDataFrame(pairs, ["length", "one", "other"])
    fingerprints_df = pairs_df.select(
        "length", winnow(F.col("one")), winnow(F.col("other"))
    )
    for length, left, right in fingerprints_df.collect():
        left, right = dict(left), dict(right)
        offsets = {
            left[hash_value] - right[hash_value]
            for hash_value in left.keys() & right.keys()
        }
        assert offsets == ({13} if length == 12 else set())


def test_jaccard_similarity_and_fingerprint_formatting(spark):
    pairs = [("a b c", "b c d"), ("a a", "a"), (None, " "), ("a", "")]
    left, right = (winnow(F.col(name), 1, 1) for name in ("one", "other"))
    pairs_df = spark.createDataFrame(pairs, ["one", "other"])
    similarities, formatted = zip(
        *pairs_df.select(
            jaccard_similarity(left, right), format_fingerprint(left)
        ).collect()
    )
    assert similarities == (0.5, 1.0, 1.0, 0.0)
    hash_value = xxhash.xxh64_intdigest(b"a", 42)
    assert formatted[1:3] == (f"{hash_value:X}:0 {hash_value:X}:1", "")
