"""Running NumPy code on Arrow data in pieces of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Working memory is a multiple of the input, so a task takes on this much at a time.
CHUNK_BYTES = 2 * 2**20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark hand Python one piece at a time, unless the session has chosen a batch size.

    By default it buffers up to 64 MB for each task, several times over and outside the heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, CHUNK_BYTES)


def iter_chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of texts or lists of ids, each of at most `limit` bytes plus one value."""
    if pa.types.is_list(values.type):
        sizes = 4 * pc.list_value_length(values).fill_null(0).to_numpy()
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    return iter_run_slices(offsets(sizes)[:-1] // limit)


def apply_in_chunks(
    function: Callable[[pa.Array], pa.Array], column: Column, returns: str
) -> Column:
    """The column of type `returns` that `function` makes of `column`, piece by piece.

    It is declared non-deterministic only to keep the optimizer from computing it once for each
    expression and filter that uses it.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for piece in iter_chunk_slices(values):
                yield function(values[piece])

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, returns).asNondeterministic()(column)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive parts starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of several ranges, one range after the other."""
    edges = offsets(lengths)
    return np.repeat(starts - edges[:-1], lengths) + np.arange(edges[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first, or differs from the one before it."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """The slices in which consecutive values are equal."""
    edges = [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(edges))


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array without nulls, end to end, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, edges, data = values.buffers()
    edges = np.frombuffer(edges, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def to_binary_array(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of `values` between each two `edges`, without a copy."""
    byte_edges = pa.array(edges.astype(np.int64) * values.itemsize, pa.int32())
    buffers = [None, byte_edges.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, buffers)
