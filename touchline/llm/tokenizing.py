"""Encode text as token ids using a Hugging Face `tokenizers` file."""

import json
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from touchline.llm.batches import to_binary_array, get_binary_buffers, apply_in_chunks

# Size limit of each Python worker's word-to-ids cache: enough for over a million words.
_REMEMBERED_BYTES = 40 * 2**20
# Uncached words are encoded in batches of this size, joined by a rare separator word.
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = b" \x01 "

# Tokenizer pipeline steps that are known never to cross whitespace boundaries.
_WORD_NORMALIZERS = [
    *(
        {"type": name}
        for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PRE_TOKENIZERS = [
    *({"type": name} for name in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def resolve_tokenizer_path(name: str) -> Path:
    """Return `name` as is if it is a path, otherwise resolve it against `TOKENIZER_DIR`."""
    return Path(name) if os.sep in name else Path(os.environ["TOKENIZER_DIR"], name)


class BroadcastTokenizer:
    """A tokenizer loaded on the driver and broadcast, so executors do not need the file.

    Special tokens are not added, and the file's truncation and padding settings are ignored. If the
    tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each distinct
    word is then encoded once and cached, which is several times faster and yields the same ids.
    """

    def __init__(self, spark: SparkSession, path: str | Path, end_id: int):
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        self.id_count = max(end_id, *tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype(np.uint16 if self.id_count <= 2**16 else np.uint32)
        self.is_wordwise = _supports_per_word_encoding(json.loads(definition))
        self._end = self.id_type.type(end_id).tobytes()
        # Workers reuse broadcast values across tasks, so the word cache persists too.
        state = {"definition": definition, "known": _make_word_lookup([], [])}
        self._state = spark.sparkContext.broadcast(state)

    def packed_ids(self, text: Column) -> Column:
        """Return a text's token ids plus `end_id`, packed as `id_type` bytes. Null counts as empty."""
        return apply_in_chunks(self._tokenize, text, "binary")

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        encode = self._by_words if self.is_wordwise else self._as_wholes
        return pc.binary_join_element_wise(encode(texts.fill_null("")), self._end, b"")

    def _as_wholes(self, texts: pa.Array) -> pa.Array:
        ids = map(self._library_ids, texts.cast(pa.binary()).to_pylist())
        return pa.array([text_ids.tobytes() for text_ids in ids], pa.binary())

    def _by_words(self, texts: pa.Array) -> pa.Array:
        cache = self._state.value["known"]
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        distinct_words = words.dictionary
        hits = cache.filter(pc.is_in(cache["word"], distinct_words))
        misses = distinct_words.filter(
            pc.invert(pc.is_in(distinct_words, hits["word"]))
        )
        batches = (
            misses[start : start + _WORDS_PER_CALL]
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        new_entries = _make_word_lookup(
            misses, pa.chunked_array(map(self._of_each_word, batches), pa.binary())
        )

        # Frequent words tend to be cached first, so evict the newer half when the cache is full.
        cache = pa.concat_tables([cache, new_entries]).combine_chunks()
        is_full = cache.nbytes > _REMEMBERED_BYTES
        self._state.value["known"] = cache[: len(cache) // 2] if is_full else cache

        lookup = pa.concat_tables([hits, new_entries])
        row_indexes = pc.index_in(distinct_words, lookup["word"]).take(words.indices)
        data, word_offsets = get_binary_buffers(
            lookup["ids"].combine_chunks().take(row_indexes)
        )
        return to_binary_array(data, word_offsets[word_lists.offsets.to_numpy()])

    def _of_each_word(self, words: pa.Array) -> pa.Array:
        """Encode separator-delimited words in a single call, at half the cost of a call per word.

        Falls back to encoding words individually if the separator's id appears anywhere else.
        """
        ids = self._library_ids(_WORD_SEPARATOR.join([*words.to_pylist(), b""]))
        separator_ids = self._library_ids(_WORD_SEPARATOR)
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(ends) != len(words):
            return self._as_wholes(words)
        return to_binary_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _library_ids(self, text: bytes) -> np.ndarray:
        state = self._state.value
        if "tokenizer" not in state:
            # Spark already runs a task on every core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            state["tokenizer"] = Tokenizer.from_str(state["definition"])
        texts = [text.decode(errors="replace")]
        (encoding,) = state["tokenizer"].encode_batch_fast(
            texts, add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type)


def _make_word_lookup(words: Sequence[bytes], ids: Sequence[bytes]) -> pa.Table:
    return pa.table(
        [words, ids], schema=pa.schema({"word": pa.binary(), "ids": pa.binary()})
    )


def _supports_per_word_encoding(definition: dict) -> bool:
    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        step = definition[stage]
        return step.get(sequence_key, [step]) if step else []

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        splitter in _WORD_PRE_TOKENIZERS
        and all(
            step["type"] in ("ByteLevel", "Digits", "Punctuation")
            for step in remaining_steps
        )
        and all(
            step in _WORD_NORMALIZERS for step in get_steps("normalizer", "normalizers")
        )
        and all(token.split() == [token] for token in added_tokens)
        and not definition["model"].get("dropout")
    )
