"""Tests for license detection on synthetic repositories."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.helpers import read_input, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    generate_text,
    with_conflicting_columns,
)
from touchline import catalog, cli
from touchline.llm import jobs
from touchline.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from touchline.llm.licenses import UNRECOGNISED, scan_licenses

SCHEMA = pa.schema(
    {"repository": pa.string(), "path": pa.string(), "text": pa.string()}
)
COPYRIGHT_LINE = "Copyright (c) 2019-2024 Imaginary Widgets Ltd\n"


def get_longest_template(spdx_id):
    return max((template for name, template in TEMPLATES if name == spdx_id), key=len)


def comment_out(text):
    return "".join(f"# {line}\n" for line in text.splitlines())


def make_files_df(spark, rows):
    row_dicts = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, SCHEMA)).repartition(3)


# (repository, path, text, expected license, path of the file that declares the license)
FILE_TREE_CASES = [
    ("a", "LICENSE", COPYRIGHT_LINE + get_longest_template("MIT"), "MIT", "LICENSE"),
    ("a", "main.py", "print(1)", "MIT", "LICENSE"),
    ("a", "main.py", "print(1)", "MIT", "LICENSE"),
    ("a", "/src//deep/./er/x.py", None, "MIT", "LICENSE"),
    ("a", "src/license.py", "def check_license(): pass", "MIT", "LICENSE"),
    (
        "a",
        "src/own.py",
        comment_out(COPYRIGHT_LINE + get_longest_template("GPL-2.0")),
        "GPL-2.0",
        "src/own.py",
    ),
    (
        "a",
        "src/y.c",
        f"/*{get_longest_template('Apache-2.0')}*/\nint y;",
        "Apache-2.0",
        "src/y.c",
    ),
    (
        "a",
        "src/z.rs",
        "// SPDX-License-Identifier: MPL-2.0\nfn z() {}",
        "MPL-2.0",
        "src/z.rs",
    ),
    (
        "a",
        "lib/COPYING.txt",
        f"{COPYRIGHT_LINE}All rights reserved.\n{get_longest_template('BSD-3-Clause')}",
        "BSD-3-Clause",
        "lib/COPYING.txt",
    ),
    ("a", "lib/LICENSE-ISC", "Ask before you copy.", UNRECOGNISED, "lib/LICENSE-ISC"),
    ("a", "lib/sub/u.c", "int u;", "BSD-3-Clause", "lib/COPYING.txt"),
    ("a", "library/v.c", "int v;", "MIT", "LICENSE"),
    ("a", "odd/LICENSE", "Ask before you copy.", UNRECOGNISED, "odd/LICENSE"),
    ("a", "odd/w.c", "int w;", UNRECOGNISED, "odd/LICENSE"),
    ("b", "main.py", "print(1)", None, None),
    (
        "b",
        "essay",
        f"{generate_text(1, 40_000)}\nLicenced under CC BY-SA 4.0",
        "CC-BY-SA-4.0",
        "essay",
    ),
    (
        "b",
        "news",
        f"{generate_text(2, 50)}\n© 2021 Daily Fiction. All rights reserved.",
        ALL_RIGHTS_RESERVED,
        "news",
    ),
    ("b", "story", "The pilot lost a licence under the new rules.", None, None),
    ("b", "other", "Licensed under the Imaginary Widgets License.", None, None),
    ("b", "remarks.py", "# no licence here\n" * 30_000, None, None),
    (None, "LICENSE", "Released under the ISC License.", "ISC", "LICENSE"),
    (None, None, "", "ISC", "LICENSE"),
    *(("c", "odd", text, None, None) for text in EDGE_CASE_TEXTS),
]


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_detects_own_and_inherited_licenses(request, session):
    spark = request.getfixturevalue(session)
    scanned_df = scan_licenses(
        with_conflicting_columns(
            make_files_df(spark, FILE_TREE_CASES), "license", "notice", "directory"
        )
    )
    rows = records(scanned_df)
    assert_no_python_udfs(scanned_df)
    assert_conflicting_columns_preserved(rows)
    actual = Counter(
        (r["repository"], r["path"], r["license"], r["license_path"]) for r in rows
    )
    assert actual == Counter((*row[:2], *row[3:]) for row in FILE_TREE_CASES)
    for row in rows:
        origin = "own" if row["license_path"] == row["path"] else "inherited"
        assert row["license_origin"] == (origin if row["license"] else None)


def test_each_template_matches_its_own_license(spark):
    rows = [
        (spdx_id, f"{i}/LICENSE", COPYRIGHT_LINE + text)
        for i, (spdx_id, text) in enumerate(TEMPLATES)
    ]
    for row in records(scan_licenses(make_files_df(spark, rows))):
        assert (row["license"], row["license_score"]) == (row["repository"], 1.0)


def test_scores_match_reference_cosine_similarity(spark):
    templates = {
        "sun": "the sun licence lets the reader copy",
        "moon": "the moon licence bars it",
    }
    texts = [
        "sun licence lets lets you copy",
        "the moon licence",
        "the licence",
        "licence to fish",
    ]

    def tfidf_vector(text):
        weights = {}
        for term, count in Counter(re.findall(r"\w+", text)).items():
            doc_freq = sum(term in template.split() for template in templates.values())
            weights[term] = (1 + math.log(count)) * (
                1 + math.log(2 / doc_freq) if doc_freq else 1.5
            )
        return Counter(
            {term: x / math.hypot(*weights.values()) for term, x in weights.items()}
        )

    def cosine_similarity(text_a, text_b):
        return sum(
            weight * tfidf_vector(text_b)[term]
            for term, weight in tfidf_vector(text_a).items()
        )

    files_df = make_files_df(spark, [("r", text, text) for text in texts])
    for row in records(scan_licenses(files_df, list(templates.items()), threshold=0)):
        score, name = max(
            (cosine_similarity(row["path"], text), name)
            for name, text in templates.items()
        )
        assert (row["license"], row["license_score"]) == (name, pytest.approx(score))


def test_license_job_runs_from_cli(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    make_files_df(spark, FILE_TREE_CASES[:2]).write.parquet(f"{tmp_path}/files.parquet")
    path_args = ["--input", str(tmp_path), "--output", str(tmp_path)]
    cli.main(
        ["file_licenses", *path_args, "--show", "0"], catalog.discover_jobs([jobs])
    )
    assert [row["license"] for row in read_input(tmp_path, "file_licenses")] == [
        "MIT",
        "MIT",
    ]


def test_handles_empty_input(spark):
    assert scan_licenses(make_files_df(spark, [])).count() == 0
