"""Sliding word windows (shingles) over one partition of a corpus, as NumPy arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from touchline.llm.batches import (
    get_binary_buffers,
    run_start_mask,
    offsets,
    concat_ranges,
)

# Location of a passage: document ID and version, starting word offset, and length in words.
SPAN_DTYPE = np.dtype(
    [("id", "<i8"), ("version", "<i8"), ("start", "<i4"), ("length", "<i4")]
)

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class Passages(NamedTuple):
    """Word spans (`places`), with the index of each span's first word and first window."""

    places: np.ndarray
    first_words: np.ndarray
    first_windows: np.ndarray

    def take(self, indices: np.ndarray) -> "Passages":
        return Passages(*(field[indices] for field in self))


class Windows:
    """All sliding windows of `size` words within passages stored as one flat array of word IDs."""

    def __init__(
        self, places: np.ndarray, word_ids: np.ndarray, vocabulary: pa.Array, size: int
    ):
        self._places = places
        self._word_ids = word_ids
        self._vocabulary = vocabulary
        self._size = size
        window_counts = np.maximum(places["length"] - (size - 1), 0)
        self._passage_starts = offsets(places["length"])[:-1]
        self._passage = np.repeat(np.arange(len(places)), window_counts)
        self._first_word = concat_ranges(self._passage_starts, window_counts)

    @classmethod
    def of_documents(cls, docs: pa.RecordBatch, size: int) -> "Windows":
        spans = np.zeros(len(docs), SPAN_DTYPE)
        spans["id"], spans["version"] = docs["id"], docs["version"]
        word_ids, vocabulary, spans["length"] = _split(docs["text"])
        return cls(spans, word_ids, vocabulary, size)

    @classmethod
    def of_packs(cls, packs: list[tuple[np.ndarray, bytes]], size: int) -> "Windows":
        """Build windows from (passage spans, passage text) pairs."""
        spans, texts = zip(*packs)
        word_ids, vocabulary, _ = _split(pa.array(texts, pa.binary()).view(pa.string()))
        return cls(np.concatenate(spans), word_ids, vocabulary, size)

    def firsts_and_repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the window indices of first occurrences and of later duplicates.

        A window that appears twice because its document was included twice counts only once.
        Windows are grouped by hash and compared word by word with the earliest in their group.
        Mismatches are then compared with each other, so hash collisions cause no false positives.
        """
        num_windows = len(self._first_word)
        hashes = _rolling_polynomial_hashes(
            _scrambled(self._word_ids.astype(np.uint64)), self._size
        )
        candidates, groups = _find_hash_collisions(hashes[self._first_word])
        order = self._corpus_order(candidates)
        sort_idx = np.lexsort((order, groups))
        candidates = candidates[sort_idx]
        groups = groups[sort_idx]
        order = order[sort_idx]

        is_first = np.ones(num_windows, bool)
        is_duplicate = np.zeros(num_windows, bool)
        while len(candidates):
            is_group_start = run_start_mask(groups)
            group_start_idx = np.flatnonzero(is_group_start)[
                np.cumsum(is_group_start) - 1
            ]
            word_starts = self._first_word[candidates]
            is_equal = np.ones(len(candidates), bool)
            for offset in range(self._size):
                word_ids = self._word_ids[offset:].take(word_starts)
                is_equal &= word_ids == word_ids.take(group_start_idx)
            is_first[candidates[is_equal & ~is_group_start]] = False
            is_duplicate[candidates[is_equal & (order > order[group_start_idx])]] = True
            candidates = candidates[~is_equal]
            groups = groups[~is_equal]
            order = order[~is_equal]
        return np.flatnonzero(is_first), np.flatnonzero(is_duplicate)

    def word_hashes(self) -> np.ndarray:
        """Return a hash of each word that is consistent across tasks."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self._vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self._vocabulary)).take(
            self._word_ids
        )

    def minimisers(
        self, windows: np.ndarray, word_hashes: np.ndarray, ngram_size: int
    ) -> np.ndarray:
        """Return each window's minimum n-gram hash, rehashed to be uniformly distributed."""
        min_hashes = _rolling_polynomial_hashes(word_hashes, ngram_size)
        width = 1
        num_ngrams = self._size - ngram_size + 1
        while width < num_ngrams:
            step = min(width, num_ngrams - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return _scrambled(min_hashes[self._first_word[windows]])

    def passages(
        self, windows: np.ndarray, labels: np.ndarray | None = None
    ) -> Passages:
        """Merge consecutive `windows` into passages, also splitting wherever `labels` change."""
        run_starts = run_start_mask(windows - np.arange(len(windows))) | run_start_mask(
            self._passage[windows]
        )
        run_starts = np.flatnonzero(
            run_starts if labels is None else run_starts | run_start_mask(labels)
        )
        start_windows = windows[run_starts]
        spans = self._places[self._passage[start_windows]]
        spans["start"] = self._positions(start_windows)
        spans["length"] = np.diff(run_starts, append=len(windows)) + self._size - 1
        return Passages(spans, self._first_word[start_windows], run_starts)

    def text_of(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return the passages' bytes, with a space after each word, and their byte offsets."""
        padded_vocab = pc.binary_join_element_wise(self._vocabulary, b"", b" ").cast(
            pa.large_binary()
        )
        lengths = passages.places["length"]
        words = padded_vocab.take(
            self._word_ids.take(concat_ranges(passages.first_words, lengths))
        )
        data, word_offsets = get_binary_buffers(words)
        return data, word_offsets[offsets(lengths)]

    def _positions(self, windows: np.ndarray) -> np.ndarray:
        passage_idx = self._passage[windows]
        relative_offsets = self._first_word[windows] - self._passage_starts[passage_idx]
        return self._places["start"][passage_idx] + relative_offsets

    def _corpus_order(self, windows: np.ndarray) -> np.ndarray:
        """Return integer sort keys that order windows by document and position."""
        ids = self._places["id"]
        versions = self._places["version"]
        sort_idx = np.lexsort((versions, ids))
        doc_rank = np.empty(len(ids), np.int64)
        doc_rank[sort_idx] = np.cumsum(
            run_start_mask(ids[sort_idx]) | run_start_mask(versions[sort_idx])
        )
        return doc_rank[self._passage[windows]] << 32 | self._positions(windows)


def _split(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Tokenize on whitespace and return the word IDs, the vocabulary and each text's word count."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    text_offsets = tokens.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    empty_idx = np.flatnonzero(word_ids == pc.index(encoded.dictionary, b"").as_py())
    word_counts = np.diff(text_offsets - np.searchsorted(empty_idx, text_offsets))
    return np.delete(word_ids, empty_idx), encoded.dictionary, word_counts


def _find_hash_collisions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and high bits of the hashes whose high bits are not unique.

    The index is packed into the low bits, because sorting values is faster than `argsort`.
    """
    index_bits = len(hashes).bit_length()
    keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    is_run_start = run_start_mask(keys >> index_bits)
    colliding_keys = keys[~(is_run_start & np.roll(is_run_start, -1))]
    return (colliding_keys & (1 << index_bits) - 1).astype(
        np.int64
    ), colliding_keys >> index_bits


def _rolling_polynomial_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of every window of `width` values, modulo 2**64."""
    if width == 1:
        return values
    right_width = 1 if width % 2 else width // 2
    left = _rolling_polynomial_hashes(values, width - right_width)
    right = values if width % 2 else left
    multiplier = np.uint64(pow(_ODD_MULTIPLIER, right_width, 2**64))
    return left[:-right_width] * multiplier + right[width - right_width :]


def _scrambled(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each value with the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
