"""Language-agnostic, document-level features for text quality classification."""

import string
from collections import Counter
from itertools import pairwise
from operator import eq

import numpy as np
import pyarrow as pa

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "letters": string.ascii_letters.encode() + bytes(range(128, 256)),
    "digits": string.digits.encode(),
    "symbols": b"#*$%&|<>@^~=+_\\/{}[]",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "line_breaks": b"\n",
    "control_characters": bytes([*range(9), *range(14, 32), 127]),
}
_IS_IN_CLASS = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)]
)

FEATURE_NAMES = (
    *(f"share_of_{name}" for name in _BYTE_CLASSES),
    "byte_entropy",
    "words",
    "mean_word_bytes",
    "longest_word_bytes",
    "share_of_short_words",
    "share_of_distinct_words",
    "share_of_commonest_word",
    "share_of_doubled_words",
    "share_of_repeated_word_pairs",
    "words_per_line",
    "share_of_repeated_lines",
    "share_of_closed_lines",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a row of finite features per text, in `FEATURE_NAMES` order. Null counts as empty."""
    encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )
    sizes = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    entropy = -(counts / sizes * np.log2(np.maximum(counts, 1) / sizes)).sum(axis=1)
    word_line_stats = [_word_and_line_statistics(text) for text in encoded]
    return np.column_stack([counts @ _IS_IN_CLASS / sizes, entropy, word_line_stats])


def _word_and_line_statistics(text: bytes) -> list[float]:
    words = text.split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    frequencies = Counter(words)
    return [
        len(words),
        lengths.sum() / n_words,
        lengths.max(initial=0),
        np.count_nonzero(lengths <= 3) / n_words,
        len(frequencies) / n_words,
        max(frequencies.values(), default=0) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (n_words - 1 - len(set(pairwise(words)))) / n_words,
        len(words) / n_lines,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line[-1] in b".!?\"'" for line in lines) / n_lines,
    ]
