"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import random
import re

import pyarrow as pa

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Names that operators use for their internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "version",
    "position",
    "size",
    "words",
    "spans",
    "count",
    "_salt",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two words\n",
    "It's ÉCOLE, İstanbul and ΟΔΟΣ; we'll pay 12,345.60 €!",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00null \u0301mark e\u0301 \ufeff",
    "日本語の文章には空白がありません。" * 30,
    "👩\u200d👩\u200d👧 🇵🇱 \U00010940\U000323b0's \u0558a",
    "<|endoftext|> and a<|startoftext|>b",
    "line\r\nline\r\n\n\nline\n \n",
    "a" * 30_000,
    "again " * 3_000,
]


def generate_text(seed, num_words, vocabulary=2000):
    """Generate sentences of synthetic words, with about thirty words per line."""
    rng = random.Random(str(seed))

    def generate_word():
        word_id = int(vocabulary ** rng.random())
        return "".join(
            "taonirsleu"[int(digit)] + "aeo"[word_id % 3] for digit in str(word_id)
        )

    separators = rng.choices(
        [" ", ", ", ". ", ".\n"], [25, 2, 2, 1], k=num_words - 1
    ) + ["."]
    return "".join(generate_word() + separator for separator in separators)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows():
    """Return rows with edge-case and very long texts, a duplicate row, a reused id and null ids."""
    rows = [(10 * i - 30, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (500, generate_text(1, 30_000)),
        (2**62, generate_text(2, 80)),
        (2**62, generate_text(2, 80)),
    ]
    return rows + [
        (7, generate_text(3, 50)),
        (7, generate_text(4, 50)),
        (None, generate_text(3, 50)),
        (None, None),
    ]


def table(spark, rows, num_partitions=3):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        num_partitions
    )


def with_conflicting_columns(docs, *extra_columns):
    """Add columns that could collide with an operator's internal ones, each set to its own name."""
    return docs.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)
