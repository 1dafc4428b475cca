"""Byte-level BPE that loads a ranks file and produces the same token ids as `tiktoken`.

A regex splits text into pre-tokens, which are encoded independently. Each distinct pre-token is
merged once per batch. Encoding and decoding are projections, so there is no shuffle and only the
vocabulary is sent to the executors.
"""

import base64
import hashlib
import re
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import (
    to_binary_array,
    get_binary_buffers,
    apply_in_chunks,
    offsets,
    iter_chunk_slices,
    concat_ranges,
)
from touchline.llm.documents import nest_columns, unnest_columns
from touchline.llm.pair_merging import PairMerger

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code point ranges of letters and numbers added after Unicode 16. The `regex` module recognises
# them, but `tiktoken` pre-tokenizes with Unicode 16, where they are neither letters nor numbers.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_PATTERN = re.compile(
    "["
    + re.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
    )
    + "]"
)
_BEYOND_CYRILLIC_PATTERN = re.compile("[^\\x00-\\u052f]")
_PRIVATE_USE_CHAR = chr(0xE000)


class BytePairCodec:
    """BPE encoder and decoder that uses ranks as token ids and treats special tokens as text."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = PRETOKENIZE_PATTERN):
        self._merger = PairMerger(ranks)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("write the groups of a split pattern as (?:...)")
        rank_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(rank_to_token.get, range(max(rank_to_token) + 1)), pa.large_binary()
        )

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = PRETOKENIZE_PATTERN
    ) -> "BytePairCodec":
        """Load a ranks file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pretokens = self._split_all(texts.cast(pa.binary()).fill_null(b""))
        dict_encoded = pretokens.flatten().dictionary_encode()
        ids, counts = self._merger.encode(
            dict_encoded.dictionary.cast(pa.binary()).to_pylist()
        )
        indices = dict_encoded.indices.to_numpy()
        ordered_ids = ids.take(
            concat_ranges(offsets(counts).take(indices), counts.take(indices))
        )
        doc_offsets = offsets(counts.take(indices))[pretokens.offsets.to_numpy()]
        return pa.ListArray.from_arrays(pa.array(doc_offsets, pa.int32()), ordered_ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        tokens = self._tokens.take(id_lists.flatten())
        if tokens.null_count:
            raise ValueError("an id is null or has no token in the vocabulary")
        data, token_offsets = get_binary_buffers(tokens)
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return to_binary_array(data, token_offsets[offsets(counts)])

    def _split_all(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize in small chunks, since Python strings use 10x the memory of their bytes."""
        list_type = pa.list_(pa.string())
        chunks = (
            map(self._split, texts[chunk_slice].to_pylist())
            for chunk_slice in iter_chunk_slices(texts, 2**17)
        )
        return pa.chunked_array(
            [pa.array(chunk, list_type) for chunk in chunks], list_type
        ).combine_chunks()

    def _split(self, text_bytes: bytes) -> list[str]:
        text = text_bytes.decode(errors="replace")
        may_have_newer_unicode = not text.isascii() and _BEYOND_CYRILLIC_PATTERN.search(
            text
        )
        if not (may_have_newer_unicode and _NEWER_UNICODE_PATTERN.search(text)):
            return self._pattern.findall(text)
        masked = _NEWER_UNICODE_PATTERN.sub(_PRIVATE_USE_CHAR, text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


def encode(text: Column, codec: BytePairCodec) -> Column:
    """Encode the full text as token ids, merging the leftmost pair first on ties.

    Null or empty text returns an empty array.
    """
    return apply_in_chunks(codec.encode, text, "array<int>")


def decode(ids: Column, codec: BytePairCodec) -> Column:
    """Decode an array of token ids to bytes, treating a null array as empty.

    The result is binary because a slice of a text's ids may end mid-character. An
    out-of-vocabulary id raises an error.
    """
    return apply_in_chunks(codec.decode, ids, "binary")


def encode_documents(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode each `text` so that the token ids can be verified against the original.

    Adds `token_ids`, `n_tokens`, `ids_sha256` (of the ids as little-endian 32-bit integers) and
    `decoded_sha256` (of the decoded bytes). Rows are processed independently.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        id_lists = codec.encode(texts)
        packed = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
        decoded = (value.as_buffer() for value in codec.decode(id_lists))
        digests = (
            [hashlib.sha256(data).hexdigest() for data in buffers]
            for buffers in (packed, decoded)
        )
        return pa.StructArray.from_arrays(
            [id_lists, *map(pa.array, digests)], ["ids", "own", "text"]
        )

    return_type = "ids array<int>, own string, text string"
    return unnest_columns(
        nest_columns(
            docs_df, coded=apply_in_chunks(round_trip, F.col("text"), return_type)
        ),
        token_ids=F.col("coded.ids"),
        n_tokens=F.size("coded.ids").cast("long"),
        ids_sha256=F.col("coded.own"),
        decoded_sha256=F.col("coded.text"),
    )
