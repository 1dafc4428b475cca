"""Exact substring deduplication using super-k-mer partitioning.

Identical word windows must be co-located in one task, but shuffling every window would move twenty
times the corpus size. As in k-mer counting (Deorowicz et al., "KMC 2", 2015), each window is
instead bucketed by its minimiser, the short n-gram in it with the lowest hash. Adjacent windows
usually share a minimiser and are shuffled as one string: a super-k-mer. This shuffles each word
about three times, or twice the text size after compression. Each bucket sorts its windows and
compares their words, so the result is exact.

Four techniques limit task size when the corpus is heavily duplicated:

- Windows are deduplicated within each batch of documents, so only the first occurrence is shuffled.
- Bucket sizes are measured up front. Windows in a hot bucket, which share a common phrase as their
  minimiser, are redistributed across all buckets by the hash of the whole window.
- Each bucket is streamed and deduplicated whenever its buffer exceeds a size threshold.
- A heavily duplicated row stores each span once, and its join to the spans is salted across tasks.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import CHUNK_BYTES, iter_chunk_slices, iter_run_slices
from touchline.llm.documents import (
    DOCUMENT_KEY,
    nest_columns,
    document_key_columns,
    text_or_empty,
    unnest_columns,
)
from touchline.llm.word_windows import SPAN_DTYPE, Windows
from touchline.operators.skew import HotKeySalter
from touchline.runtime import materialize_with_shuffle_cleanup, get_shuffle_partitions

_MINIMISER_WORDS = 4
# Per-row shuffle overhead, excluding the text.
_ROW_BYTES = 64
_PACKED_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "places": pa.binary(), "words": pa.binary()}
)
_SPAN_SCHEMA = "id long, version long, start int, length int"
_REMOVAL_SCHEMA = (
    "text string, removed_spans array<struct<start: int, length: int>>, n_removed long"
)
_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")


def remove_repeated_passages(
    docs: DataFrame, window_size: int = 20, bucket_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove from each `text` all words covered by a window that occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. A window is
    `window_size` consecutive words of one document. Earlier means a smaller `doc_id`, or a smaller
    start offset in the same document. Windows are matched on the input, before any removal.

    Adds `removed_spans`, as (`start`, `length`) in input words, and their total length `n_removed`.
    Words are removed with their trailing whitespace. A text with nothing to remove, such as a null,
    empty or short one, is unchanged, and one with every word removed becomes empty. Null ids sort
    last, and different texts with the same id are ordered by their hash. Rows with the same id and
    text count as one document: all are kept and get the same result.

    `bucket_bytes` is the amount of text a task processes at a time. It does not affect the result.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    nested_df = nest_columns(docs, **document_key_columns())
    texts = nest_columns(docs, **document_key_columns(), text=text_or_empty()).drop(
        "row"
    )
    salter = HotKeySalter(
        texts, DOCUMENT_KEY, weight=F.octet_length("text") + _ROW_BYTES
    )
    packed_span = F.shiftleft(F.col("length").cast("long"), 32) + F.col("start")
    spans = materialize_with_shuffle_cleanup(
        _find_repeated_spans(texts, salter.total, window_size, bucket_bytes)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(packed_span).alias("spans"))
    )
    text = F.col("row")["text"]
    has_spans = F.isnotnull("spans")
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, _REMOVAL_SCHEMA
    ).asNondeterministic()
    joined_df = salter.join(nested_df, spans.hint("shuffle_hash"), "left")
    return unnest_columns(
        joined_df.withColumn("cut", remove_spans_udf(F.when(has_spans, text), "spans")),
        text=F.when(has_spans, F.col("cut.text")).otherwise(text),
        removed_spans=F.col("cut.removed_spans"),
        n_removed=F.col("cut.n_removed"),
    )


def _find_repeated_spans(
    texts: DataFrame, total_bytes: int, window_size: int, bucket_bytes: int
) -> DataFrame:
    """Return a span for each run of windows that also occur earlier. Spans may overlap."""
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, 2 * total_bytes // bucket_bytes)
    plan = _ShufflePlan(
        window_size, bucket_bytes, num_buckets, _build_compression_dictionary(texts)
    )

    # A word takes at least two bytes, so an average-sized bucket never exceeds the hot threshold.
    bucket_counts_df = texts.mapInArrow(plan.loads, "bucket long, windows long")
    hot_buckets = bucket_counts_df.groupBy("bucket").agg(
        F.sum("windows").alias("windows")
    )
    hot_buckets = hot_buckets.filter(F.col("windows") > bucket_bytes // 4).toArrow()[
        "bucket"
    ]
    is_hot = np.zeros(num_buckets, bool)
    is_hot[hot_buckets.to_numpy()] = True
    plan = replace(plan, crowded=np.packbits(is_hot, bitorder="little").tobytes())

    def find_bucket_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for spans in plan.repeats(batches):
            yield pa.record_batch(
                {name: spans[name].copy() for name in SPAN_DTYPE.names}
            )

    packed_df = texts.mapInArrow(plan.packs, "bucket int, places binary, words binary")
    # Buckets are similar in size, so round-robin balances tasks better than hash partitioning.
    partitioned_df = packed_df.repartitionById(
        min(num_buckets, get_shuffle_partitions(texts.sparkSession)), "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, _SPAN_SCHEMA
    )


@dataclass(frozen=True)
class _ShufflePlan:
    """Routes windows to shuffle buckets. `crowded` is a bitmap of the hot buckets."""

    window: int
    bucket_bytes: int
    buckets: int
    dictionary: bytes
    crowded: bytes = b""

    def loads(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial window counts per minimiser bucket, before any redistribution."""
        for windows in self._windows(batches):
            originals, _ = windows.firsts_and_repeats()
            bucket_ids = self._buckets(
                windows, originals, windows.word_hashes(), _MINIMISER_WORDS
            )
            unique_ids, counts = np.unique(bucket_ids, return_counts=True)
            yield pa.record_batch({"bucket": unique_ids, "windows": counts})

    def packs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack the spans and compressed words of each batch's super-k-mers into one row per bucket.

        A row with null `words` holds the duplicate spans already found within the batch.
        """
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(
            level=1, dict_data=dictionary, write_dict_id=False
        )
        for windows in self._windows(batches):
            originals, duplicates = windows.firsts_and_repeats()
            bucket_ids = self._uncrowded_buckets(windows, originals)
            kmers = windows.passages(originals, labels=bucket_ids)
            kmers = kmers.take(
                np.argsort(bucket_ids[kmers.first_windows], kind="stable")
            )
            bucket_ids, (text, offsets) = bucket_ids[
                kmers.first_windows
            ], windows.text_of(kmers)
            rows = [
                {
                    "bucket": bucket_ids[run.start],
                    "places": kmers.places[run].tobytes(),
                    "words": compressor.compress(
                        text[offsets[run.start] : offsets[run.stop]]
                    ),
                }
                for run in iter_run_slices(bucket_ids)
            ]
            if len(duplicates):
                duplicate_spans = windows.passages(duplicates).places
                arbitrary_bucket = hash(duplicate_spans[0].item()) % self.buckets
                rows.append(
                    {"bucket": arbitrary_bucket, "places": duplicate_spans.tobytes()}
                )
            yield pa.RecordBatch.from_pylist(rows, _PACKED_SCHEMA)

    def repeats(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield the duplicate spans found in one bucket's packed rows."""
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        buffer, pending_bytes = [], 0
        for batch in batches:
            for spans, words in zip(
                batch["places"].to_pylist(), batch["words"].to_pylist()
            ):
                if words is None:
                    yield np.frombuffer(spans, SPAN_DTYPE)
                    continue
                buffer.append(
                    (np.frombuffer(spans, SPAN_DTYPE), decompressor.decompress(words))
                )
                pending_bytes += len(buffer[-1][1])
                if pending_bytes > 3 * self.bucket_bytes:
                    windows = Windows.of_packs(buffer, self.window)
                    originals, duplicates = map(
                        windows.passages, windows.firsts_and_repeats()
                    )
                    buffer = [
                        (originals.places, windows.text_of(originals)[0].tobytes())
                    ]
                    pending_bytes = 0
                    yield duplicates.places
        if buffer:
            windows = Windows.of_packs(buffer, self.window)
            yield windows.passages(windows.firsts_and_repeats()[1]).places

    def _windows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Windows]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], self.bucket_bytes):
                yield Windows.of_documents(batch[chunk], self.window)

    def _buckets(
        self,
        windows: Windows,
        indexes: np.ndarray,
        word_hashes: np.ndarray,
        ngram_size: int,
    ) -> np.ndarray:
        minimisers = windows.minimisers(
            indexes, word_hashes, min(ngram_size, self.window)
        )
        return (minimisers % self.buckets).astype(np.int64)

    def _uncrowded_buckets(self, windows: Windows, indexes: np.ndarray) -> np.ndarray:
        word_hashes = windows.word_hashes()
        bucket_ids = self._buckets(windows, indexes, word_hashes, _MINIMISER_WORDS)
        hot_bitmap = np.frombuffer(self.crowded, np.uint8)
        to_rehash = np.flatnonzero(hot_bitmap[bucket_ids // 8] >> (bucket_ids % 8) & 1)
        if len(to_rehash):
            bucket_ids[to_rehash] = self._buckets(
                windows, indexes[to_rehash], word_hashes, self.window
            )
        return bucket_ids


def _build_compression_dictionary(texts: DataFrame) -> bytes:
    """Train a zstd dictionary on 2 MB of the corpus, so that even a single super-k-mer compresses.

    The dictionary affects only the shuffle size. It is empty if the corpus is too small to train on.
    """
    excerpts = texts.select(F.substring(F.col("text").cast("binary"), 1, 2048)).take(
        1024
    )
    try:
        samples = [bytes(excerpt) for (excerpt,) in excerpts]
        return zstandard.train_dictionary(
            2**16, samples, k=200, d=6, level=1
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32()}))
    result_type = pa.struct(
        {"text": pa.string(), "removed_spans": spans_type, "n_removed": pa.int64()}
    )
    results = (
        (
            _remove_spans(text.as_py(), doc_spans.as_py())
            if doc_spans.is_valid
            else (None, [], 0)
        )
        for text, doc_spans in zip(texts.cast(pa.binary()), spans)
    )
    return pa.array(results, result_type, size=len(texts))


def _remove_spans(
    text: bytes, spans: list[int]
) -> tuple[str, list[tuple[int, int]], int]:
    """Return the text with `spans` removed, the merged spans, and the number of words removed."""
    words = _WORD_AND_SPACE_PATTERN.findall(text)
    keep_mask = np.ones(len(words), bool)
    for span in spans:
        length, start = divmod(span, 2**32)
        keep_mask[start : start + length] = False
    starts, ends = (
        np.flatnonzero(np.diff(keep_mask, prepend=True, append=True)).reshape(-1, 2).T
    )
    indent = text[: len(text) - len(text.lstrip())]
    remaining_text = indent + b"".join(compress(words, keep_mask.tolist()))
    merged_spans = list(zip(starts.tolist(), (ends - starts).tolist()))
    remaining_text = remaining_text if keep_mask[-1] else remaining_text.rstrip()
    return (
        remaining_text.decode(errors="replace"),
        merged_spans,
        int(np.sum(~keep_mask)),
    )
