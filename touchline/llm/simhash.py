"""Near-duplicate detection with SimHash (Charikar, STOC 2002).

Texts are read once, and only their 64-bit fingerprints are shuffled. Fingerprints are deduplicated
before the search, so a large group of duplicates costs no more than a single document. The joins
that map clusters back to documents salt hot cluster, fingerprint and document keys.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import apply_in_chunks
from touchline.llm.documents import (
    DOCUMENT_KEY,
    nest_columns,
    document_key_columns,
    unnest_columns,
)
from touchline.llm.pigeonring import find_near_duplicate_edges
from touchline.operators.graph import distributed_connected_components
from touchline.operators.skew import HotKeySalter, store_and_measure
from touchline.runtime import materialize

SHINGLE_WORDS = 3
HAMMING_DISTANCE = 3

_SEED = 42
# The largest chunk whose per-bit counts cannot overflow uint16.
_SHINGLES_PER_CHUNK = 2**16 - 1


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a text as a signed long.

    The text is split on ASCII whitespace, with A to Z lowercased. Each shingle of `shingle_words`
    words (or the whole text, if shorter) is joined with spaces and hashed with XXH64. A bit is set
    if it is set in more than half of the hashes, so ties give 0, as does a text that is null or has
    no words.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(
            [_compute_fingerprint(value, shingle_words) for value in encoded],
            pa.int64(),
        )

    return apply_in_chunks(compute_fingerprints, text, "long")


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = HAMMING_DISTANCE,
    bucket_rows: int = 4096,
) -> DataFrame:
    """Cluster near-duplicates, returning only `doc_id`, `fingerprint` and `component_id` per row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest `doc_id` in the connected component. Texts without words are
    clustered like any other, and duplicate rows are preserved. Rows with a null id are included,
    but `component_id` is null only if every id in the component is. `bucket_rows` limits the size
    of the search buckets and does not affect the result.
    """
    members_df = _assign_clusters(docs, shingle_words, max_distance, bucket_rows)
    return members_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = HAMMING_DISTANCE,
    bucket_rows: int = 4096,
) -> DataFrame:
    """Keep exactly one row per cluster, with the smallest `doc_id`; see `cluster_near_duplicates`.

    Null ids sort last, and different texts with the same id are ordered by their hash.
    """
    members_df = _assign_clusters(docs, shingle_words, max_distance, bucket_rows)
    duplicate_keys_df, is_small = store_and_measure(
        members_df.filter(F.isnotnull("first"))
        .groupBy(
            *DOCUMENT_KEY, (F.struct(*DOCUMENT_KEY) == F.col("first")).alias("stays")
        )
        .count()
        .filter("NOT stays OR count > 1")
    )
    nested_df = nest_columns(docs, **document_key_columns())
    salter = HotKeySalter(members_df, DOCUMENT_KEY)
    deduped_df = salter.look_up(
        nested_df, duplicate_keys_df.select(*DOCUMENT_KEY), is_small, "anti"
    )
    retained_keys_df = duplicate_keys_df.filter("stays").select(*DOCUMENT_KEY)
    if not retained_keys_df.isEmpty():
        exact_duplicates_df = salter.look_up(
            nested_df, retained_keys_df, is_small, "semi"
        )
        deduped_df = deduped_df.unionByName(
            exact_duplicates_df.dropDuplicates(DOCUMENT_KEY)
        )
    return unnest_columns(deduped_df)


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Assign each row a cluster. In multi-row clusters, `first` is the representative's key."""
    hashed_df = nest_columns(
        docs,
        **document_key_columns(),
        fingerprint=simhash(F.col("text"), shingle_words),
    )
    fingerprints_df = materialize(
        hashed_df.select("row.doc_id", *DOCUMENT_KEY, "fingerprint")
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("component_id"),
            F.min(F.struct(*DOCUMENT_KEY)).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    edges_df = find_near_duplicate_edges(distinct_df, max_distance, bucket_rows)
    components_df = distributed_connected_components(
        edges_df, [], ("one", "other")
    ).toDF("fingerprint", "component")
    duplicates_df = materialize(
        distinct_df.join(components_df, "fingerprint", "left")
        .filter(F.isnotnull("component") | (F.col("copies") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives_df = duplicates_df.groupBy("component").agg(
        F.min("component_id").alias("component_id"), F.min("first").alias("first")
    )
    mapping_df = duplicates_df.select("fingerprint", "component")
    clusters_df, is_small = store_and_measure(
        HotKeySalter(mapping_df, ["component"]).join(mapping_df, representatives_df)
    )
    members_df = HotKeySalter(fingerprints_df, ["fingerprint"]).look_up(
        fingerprints_df, clusters_df, is_small, "left"
    )
    return members_df.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, num_hashes = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_hashes += len(chunk)
    return np.packbits(2 * bit_counts > num_hashes).view(np.int64).item()
