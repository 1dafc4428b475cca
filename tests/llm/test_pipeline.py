"""End-to-end pipeline tests on sample data with injected duplicates, repeated passages and junk."""

import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import read_input
from tests.llm.corpus import make_edge_case_rows, split_words

COPY, NEAR_COPY, QUOTING, JUNK = range(10_001, 10_005)


def write_corpus(corpus_dir, source_dir, rows):
    schema = pq.read_schema(f"{source_dir}/documents.parquet").remove_metadata()
    for name in ("n_removed", "copy", "score", "others"):
        schema = schema.append(pa.field(name, pa.string()))
        rows = [row | {name: name} for row in rows]
    pq.write_table(pa.Table.from_pylist(rows, schema), corpus_dir / "documents.parquet")
    (corpus_dir / "labels.parquet").symlink_to(f"{source_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stages(spark, sample_data, tmp_path_factory):
    """Return the input rows, each stage's output rows and the document that was duplicated."""
    high_quality_ids = {
        row["doc_id"] for row in read_input(sample_data, "labels") if row["quality"]
    }
    docs = read_input(sample_data, "documents")
    original_doc, other_doc = [
        doc
        for doc in docs
        if doc["doc_id"] in high_quality_ids and doc["n_chars"] > 8000
    ][:2]
    quoted_passage = " ".join(split_words(original_doc["text"])[100:160])
    injected_texts = {
        COPY: original_doc["text"],
        NEAR_COPY: original_doc["text"] + " Indeed.",
        QUOTING: f"{' '.join(split_words(other_doc['text'])[300::-1])}\n{quoted_passage}\nSo it ends.",
        JUNK: other_doc["text"].replace(" ", "### "),
    }
    extra_rows = [
        *injected_texts.items(),
        *((doc_id and doc_id + 20_000, text) for doc_id, text in make_edge_case_rows()),
    ]
    docs += [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in extra_rows
    ]

    corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), sample_data, docs)
    result_df = corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/out")
    stage_outputs = {
        name: read_input(f"{corpus_dir}/out", name)
        for name, _ in corpus_pipeline.STAGES
    }
    assert result_df.count() == len(stage_outputs["byte_bpe"])
    return {
        "input": read_input(corpus_dir, "documents"),
        "original": original_doc,
        **stage_outputs,
    }


def texts(rows):
    return {row["doc_id"]: row["text"] for row in rows}


def test_intermediate_stages_preserve_input_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(stages[name][0]) == list(stages["input"][0])
        assert {(row["n_removed"], row["copy"]) for row in stages[name]} == {
            ("n_removed", "copy")
        }
        assert all(row["n_chars"] == len(row["text"] or "") for row in stages[name])


def test_quality_filter_drops_junk_and_keeps_high_quality_documents(
    stages, sample_data
):
    retained_texts = texts(stages["quality_classifier"])
    labels = read_input(sample_data, "labels")
    assert (
        JUNK not in retained_texts
        and {COPY, NEAR_COPY, QUOTING} <= retained_texts.keys()
    )
    assert sum(
        (row["doc_id"] in retained_texts) == row["quality"] for row in labels
    ) >= 0.99 * len(labels)


def test_near_dedup_removes_duplicates_and_keeps_original(stages):
    deduped_texts = texts(stages["simhash_near_dedup"])
    assert (
        stages["original"]["text"] in deduped_texts.values()
        and not {COPY, NEAR_COPY} & deduped_texts.keys()
    )
    assert (
        max(Counter(row["text"] for row in stages["simhash_near_dedup"]).values()) == 1
    )


def test_substring_dedup_removes_only_quoted_passage(stages):
    before, after = (
        texts(stages[name]) for name in ("simhash_near_dedup", "substring_dedup")
    )
    prefix, _, suffix = before[QUOTING].split("\n")
    assert after[QUOTING] == f"{prefix}\n{suffix}"


def test_mixture_samples_deduplicated_documents_and_is_fully_tokenized(stages):
    def get_id_and_hash(row):
        return row["doc_id"], hashlib.sha256((row["text"] or "").encode()).hexdigest()

    deduped_counts = Counter(map(get_id_and_hash, stages["substring_dedup"]))
    mixed_counts = Counter(map(get_id_and_hash, stages["source_mixing"]))
    assert (
        mixed_counts.keys() < deduped_counts.keys() and max(mixed_counts.values()) > 1
    )
    assert (
        Counter((row["doc_id"], row["decoded_sha256"]) for row in stages["byte_bpe"])
        == mixed_counts
    )


def test_handles_empty_input(spark, sample_data, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, sample_data, [])).count() == 0
    )
