"""Tests that byte-level BPE matches `tiktoken` token ids and decodes to the original text."""

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import read_input, records
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)
from touchline.llm import jobs
from touchline.llm.byte_bpe import (
    PRETOKENIZE_PATTERN,
    BytePairCodec,
    decode,
    encode,
    encode_documents,
)
from touchline.llm.tokenizing import resolve_tokenizer_path

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_encoders(ranks):
    reference = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return BytePairCodec(ranks), reference.encode_ordinary


def from_file(filename):
    lines = map(bytes.split, resolve_tokenizer_path(filename).read_bytes().splitlines())
    return make_encoders({base64.b64decode(token): int(rank) for token, rank in lines})


def assert_same_ids(encoders, texts):
    codec, reference_encode = encoders
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [reference_encode(text or "") for text in texts]
    assert codec.decode(token_ids).to_pylist() == [
        (text or "").encode() for text in texts
    ]


@pytest.fixture(scope="module")
def encoders():
    return from_file(jobs.BYTE_BPE_RANKS_FILE)


def test_merges_leftmost_lowest_rank_pair():
    codec = BytePairCodec(SINGLE_BYTE_RANKS | {b"bc": 256, b"aa": 257, b"ab": 258})
    assert codec.encode(pa.array(["aaa", "abc"])).to_pylist() == [[257, 97], [97, 256]]


@settings(deadline=None)
@given(st.lists(st.text() | st.text("ab 'st\n\t1é"), max_size=5))
def test_matches_tiktoken_on_arbitrary_text(encoders, texts):
    assert_same_ids(encoders, texts)


def test_matches_tiktoken_across_unicode_scripts(encoders):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 7),
        *range(0xE000, 0x40000, 7),
    ]
    assert_same_ids(encoders, [f"{chr(code_point)}'s" for code_point in code_points])


def test_matches_tiktoken_with_alternate_vocabulary():
    assert_same_ids(
        from_file("byte_bpe_multi_50k.tiktoken"),
        [text for _, text in make_edge_case_rows()],
    )


@pytest.mark.parametrize("seed", range(3))
def test_matches_tiktoken_with_random_ranks_across_piece_lengths(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(90)
    )
    ranks = SINGLE_BYTE_RANKS | {token: 256 + i for i, token in enumerate(tokens)}
    texts = ["".join(rng.choices("abc", k=length)) for length in (*range(270), 3000)]
    assert_same_ids(make_encoders(ranks), texts)


def test_rejects_incomplete_vocabulary_and_unknown_token_ids(encoders):
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})
    with pytest.raises(IndexError):
        encoders[0].decode(pa.array([[10**6]], pa.list_(pa.int32())))


def test_encodes_edge_case_documents(spark, encoders):
    codec, reference_encode = encoders
    rows = records(
        encode_documents(
            with_conflicting_columns(table(spark, make_edge_case_rows()), "token_ids"),
            codec,
        )
    )
    assert len(rows) == len(make_edge_case_rows())
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        assert row["token_ids"] == reference_encode(row["text"] or "")
        assert (
            row["decoded_sha256"]
            == hashlib.sha256((row["text"] or "").encode()).hexdigest()
        )
    assert records(encode_documents(table(spark, []), codec)) == []


def test_column_functions_round_trip(spark, encoders):
    decoded = decode(encode(F.col("text"), encoders[0]), encoders[0])
    for text, actual in (
        table(spark, make_edge_case_rows(), 1).select("text", decoded).collect()
    ):
        assert actual == (text or "").encode()


def test_round_trip_job_matches_tiktoken(spark, tiny_data, encoders):
    expected = []
    for doc in read_input(tiny_data, "documents"):
        token_ids = np.array(encoders[1](doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (token_ids, doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(token_ids), *digests))
    assert sorted(jobs.byte_bpe_round_trip(spark, tiny_data).collect()) == sorted(
        expected
    )
