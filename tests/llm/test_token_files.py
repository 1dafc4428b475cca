"""Test that token files round-trip the exact IDs produced by the tokenizers library."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import read_input, records
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from touchline.llm import jobs, stream_vbyte, token_files, tokenizing
from touchline.llm.token_files import (
    RANK_FILE,
    read_blocks,
    read_token_files,
    write_token_files,
)
from touchline.llm.tokenizing import BroadcastTokenizer, resolve_tokenizer_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def reference_token_ids(name, texts, end_id):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def test_stream_vbyte_encodes_known_values():
    control, data = stream_vbyte.encode(np.array([1, 256, 65_536, 2**24, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255, 0, 0, 0]


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trip(values):
    encoded = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(*encoded, len(values)).tolist() == values


@pytest.mark.parametrize("name, end_id", [(WORD_BPE, 2), (BYTE_BPE, 70_000)])
def test_edge_case_documents_round_trip_in_order(spark, tmp_path, name, end_id):
    rows = make_edge_case_rows() + [
        (1000 + seed, generate_text(seed, 60)) for seed in range(60)
    ]
    docs = with_conflicting_columns(table(spark, rows), "ids", "origin")
    output_dir = tmp_path / "with space"
    write_token_files(
        docs, str(output_dir), resolve_tokenizer_path(name), end_id, 500, file_blocks=2
    )

    stored_rows = sorted(
        records(read_token_files(spark, str(output_dir))), key=lambda row: row["start"]
    )
    expected = reference_token_ids(name, [text for _, text in rows], end_id)
    actual = Counter(
        (row["doc_id"], *np.frombuffer(row["ids"], "<u4").tolist())
        for row in stored_rows
    )
    assert actual == Counter((doc_id, *ids) for (doc_id, _), ids in zip(rows, expected))
    doc_ids = [row["doc_id"] for row in stored_rows]
    lengths = [row["n_tokens"] for row in stored_rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row["start"] for row in stored_rows] == np.cumsum(
        [0, *lengths[:-1]]
    ).tolist()

    files = sorted(output_dir.glob("part-*"))
    blocks = [block for path in files for block in read_blocks(path.read_bytes())]
    assert len(blocks) > len(files) > 3
    assert [block.start for block in blocks] == sorted(block.start for block in blocks)
    counts = Counter(token for ids in expected for token in ids)
    tokens_by_rank = np.fromfile(output_dir / RANK_FILE, "<u4").tolist()
    assert tokens_by_rank == sorted(
        tokens_by_rank, key=lambda token: (-counts[token], token)
    )


def test_word_cache_preserves_token_ids_across_unicode_characters(spark):
    characters = [chr(code) for code in (*range(0x3100), *range(0xFB00, 0x10000))]
    texts = [
        "".join(f"A{c} {c}e{c}\n" for c in characters[start::40]) for start in range(40)
    ]
    tokenizer = BroadcastTokenizer(spark, resolve_tokenizer_path(WORD_BPE), 2)
    assert tokenizer.is_wordwise
    packed = table(spark, enumerate(texts)).select(
        "doc_id", tokenizer.packed_ids(F.col("text"))
    )
    actual = [
        np.frombuffer(ids, tokenizer.id_type).tolist()
        for _, ids in sorted(packed.collect())
    ]
    assert actual == reference_token_ids(WORD_BPE, texts, 2)


def test_word_cache_eviction_preserves_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    tokenizer = BroadcastTokenizer(spark, resolve_tokenizer_path(WORD_BPE), 2)
    texts = [generate_text(seed, 100) for seed in range(20)]
    packed = (tokenizer._tokenize(pa.array([text]))[0].as_py() for text in texts)
    actual = [np.frombuffer(ids, tokenizer.id_type).tolist() for ids in packed]
    assert actual == reference_token_ids(WORD_BPE, texts, 2)
    assert tokenizer._state.value["known"].nbytes < 4000


def test_empty_table_round_trips_and_existing_or_incomplete_output_raises(
    spark, tmp_path
):
    write_token_files(
        table(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_BPE), 2
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(
            table(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_BPE), 2
        )
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path / "other"))


def test_writes_are_atomic_and_idempotent(tmp_path):
    def interrupted_chunks():
        yield b"half"
        raise InterruptedError

    with pytest.raises(InterruptedError):
        token_files._write_atomically(tmp_path.as_uri(), "part-0", interrupted_chunks())
    assert not list(tmp_path.glob("part-*"))
    for _ in range(2):
        token_files._write_atomically(tmp_path.as_uri(), "part-0", [b"whole"])
    assert [path.read_bytes() for path in tmp_path.glob("part-*")] == [b"whole"]


def test_job_matches_reference_and_truncated_file_raises(spark, tiny_data, tmp_path):
    docs = sorted(read_input(tiny_data, "documents"), key=lambda doc: doc["doc_id"])
    expected, offset = [], 0
    for doc, ids in zip(
        docs, reference_token_ids(WORD_BPE, [doc["text"] for doc in docs], 2)
    ):
        expected.append(
            (doc["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        offset += len(ids)
    assert (
        sorted(jobs.token_id_files(spark, tiny_data, str(tmp_path)).collect())
        == expected
    )

    contents = [path.read_bytes() for path in tmp_path.glob("tokens/part-*")]
    assert sum(map(len, contents)) < 1.7 * offset
    with pytest.raises(ValueError):
        list(read_blocks(contents[0][:-1]))
