"""Compact binary file format for token ids that a training job can read with only NumPy.

Ids are replaced by their corpus-wide frequency rank, so the 256 most frequent take one byte, and
the ranks are encoded with Stream VByte. All numbers are little-endian. Directory layout:

  ids_by_rank.u32   uint32: the token id for each rank. Frequency ties are broken by id.
  part-*.tokens     blocks of whole documents, sorted by `doc_id` across files in name order.
  _SUCCESS          written last

Block layout:

  header     the magic bytes `TOKENS01`, then as int64: the block's global token offset, document
             count, token count and data size in bytes
  documents  per document: int64 `doc_id`, a byte that is 1 if the id is null, uint32 token count
  control    one byte for every four tokens
  data       the encoded ranks
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import stream_vbyte
from touchline.llm.batches import (
    to_binary_array,
    get_binary_buffers,
    offsets,
    iter_chunk_slices,
)
from touchline.llm.tokenizing import BroadcastTokenizer
from touchline.runtime import materialize_with_shuffle_cleanup
from touchline.sources.files import (
    find_first_visible_entry,
    qualify_path,
    is_write_complete,
    mark,
)

RANK_FILE = "ids_by_rank.u32"

_MAGIC = b"TOKENS01"
_HEADER_FORMAT = "<8s4q"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])


@dataclass(frozen=True)
class Block:
    """A block of consecutive documents, with their token ranks and its global token offset."""

    start: int
    documents: np.ndarray
    ranks: np.ndarray

    def to_bytes(self) -> bytes:
        control, data = stream_vbyte.encode(self.ranks)
        sizes = len(self.documents), len(self.ranks), len(data)
        header = struct.pack(_HEADER_FORMAT, _MAGIC, self.start, *sizes)
        return b"".join([header, self.documents.tobytes(), control, data])


def read_blocks(content: bytes) -> Iterator[Block]:
    """Yield the blocks of one file. Raises if the file is truncated or in a different format."""
    reader = pa.BufferReader(content)

    def read_array(count: int, dtype: np.dtype = np.dtype(np.uint8)) -> np.ndarray:
        return np.frombuffer(reader.read_buffer(count * dtype.itemsize), dtype, count)

    while reader.tell() < reader.size():
        header = read_array(struct.calcsize(_HEADER_FORMAT))
        magic, start, n_documents, n_tokens, data_bytes = struct.unpack(
            _HEADER_FORMAT, header
        )
        if magic != _MAGIC:
            raise ValueError("not a block of token ids")
        documents = read_array(n_documents, _DOCUMENT_DTYPE)
        control = read_array(stream_vbyte.control_byte_count(n_tokens))
        yield Block(
            start,
            documents,
            stream_vbyte.decode(control, read_array(data_bytes), n_tokens),
        )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str | Path,
    end_id: int,
    block_tokens: int = 2**19,
    file_blocks: int = 64,
) -> None:
    """Tokenize documents, append `end_id` to each, and write them to a new shared directory.

    A null text counts as empty and produces only `end_id`. Null ids sort first. Rows with the same
    `doc_id` are all written, ordered by text hash. Documents are never split, so a block may exceed
    `block_tokens` by one document.
    """
    spark = docs.sparkSession
    if find_first_visible_entry(spark, output_dir) is not None:
        raise FileExistsError(
            f"token files need an empty folder, but {output_dir} holds files"
        )
    tokenizer = BroadcastTokenizer(spark, tokenizer_path, end_id)
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    tokens_df = materialize_with_shuffle_cleanup(
        docs.select(
            F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("origin")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", tokenizer.packed_ids(F.col("text")).alias("ids"))
    )
    id_type = tokenizer.id_type
    uri = qualify_path(spark, output_dir)
    ids_by_rank = np.argsort(
        -_count_token_ids(tokens_df, id_type, tokenizer.id_count), kind="stable"
    )
    ranks_by_id = np.argsort(ids_by_rank).astype(np.uint32)
    partition_offsets = _compute_partition_offsets(tokens_df, id_type)

    def encode_blocks(
        batches: Iterable[pa.RecordBatch], partition_id: int
    ) -> Iterator[bytes]:
        tokens_written = 0
        for batch in batches:
            for chunk in iter_chunk_slices(
                batch["ids"], block_tokens * id_type.itemsize
            ):
                doc_ids, (packed, byte_offsets) = batch["doc_id"][
                    chunk
                ], get_binary_buffers(batch["ids"][chunk])
                lengths = np.diff(byte_offsets) // id_type.itemsize
                fields = [doc_ids.fill_null(0), doc_ids.is_null(), lengths]
                documents = np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE)
                ranks = ranks_by_id.take(packed.view(id_type))
                yield Block(
                    partition_offsets[partition_id] + tokens_written, documents, ranks
                ).to_bytes()
                tokens_written += len(ranks)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        blocks = encode_blocks(batches, partition_id)
        for file_index, first_block in enumerate(blocks):
            name = f"part-{partition_id:07d}-{file_index:05d}.tokens"
            _write_atomically(
                uri, name, chain([first_block], islice(blocks, file_blocks - 1))
            )
            yield pa.record_batch({"file": [name]})

    _write_atomically(uri, RANK_FILE, [ids_by_rank.astype("<u4").tobytes()])
    tokens_df.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()
    mark(spark, f"{output_dir}/_SUCCESS")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, global offset `start`, `n_tokens` and `ids` (uint32 bytes)."""
    if not is_write_complete(spark, input_dir):
        raise FileNotFoundError(f"{input_dir} holds no finished token files")

    def read_binary_files(pattern: str) -> DataFrame:
        return spark.read.load(input_dir, "binaryFile", pathGlobFilter=pattern).select(
            "content"
        )

    ids_by_rank = np.frombuffer(read_binary_files(RANK_FILE).first().content, "<u4")

    def to_record_batch(block: Block) -> pa.RecordBatch:
        doc_ids, is_null, lengths = (
            block.documents[name].copy() for name in _DOCUMENT_DTYPE.names
        )
        token_offsets = offsets(lengths)
        columns = {
            "doc_id": pa.array(doc_ids, mask=is_null),
            "start": block.start + token_offsets[:-1],
            "n_tokens": np.diff(token_offsets),
            "ids": to_binary_array(ids_by_rank.take(block.ranks), token_offsets),
        }
        return pa.record_batch(columns)

    def decode_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from map(to_record_batch, read_blocks(content.as_buffer()))

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return read_binary_files("part-*.tokens").mapInArrow(decode_files, schema)


def _count_token_ids(
    tokens_df: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count occurrences of each token id. Each task pre-aggregates to one row per id."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["ids"]):
                packed, _ = get_binary_buffers(batch["ids"][chunk])
                local_counts += np.bincount(packed.view(id_type), minlength=vocab_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(local_counts), "n": local_counts[local_counts > 0]}
        )

    partial_counts_df = tokens_df.select("ids").mapInArrow(
        count_partition, "id long, n long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _compute_partition_offsets(
    tokens_df: DataFrame, id_type: np.dtype
) -> dict[int, int]:
    """Return the global token offset of each partition of a materialized DataFrame."""
    sizes_df = tokens_df.groupBy(F.spark_partition_id()).agg(
        F.sum(F.octet_length("ids"))
    )
    partition_bytes = dict(sorted(sizes_df.collect()))
    return dict(
        zip(
            partition_bytes,
            (offsets(list(partition_bytes.values())) // id_type.itemsize).tolist(),
        )
    )


def _write_atomically(uri: str, name: str, chunks: Iterable[bytes]) -> None:
    """Write to a hidden temp file and rename it, so a failed task never exposes a partial file.

    Retries are idempotent: they read the same materialized partition and rewrite the same files.
    """
    file_system, directory = FileSystem.from_uri(uri)
    file_system.create_dir(directory)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        for chunk in chunks:
            stream.write(chunk)
    file_system.move(temp_path, f"{directory}/{name}")
