"""Test page extraction and ingestion against a reference implementation and handwritten markup."""

import time
from collections import defaultdict

import pytest

from tests import plain_pages
from tests.helpers import assert_same_rows, list_data_files, records, write_input
from touchline.plans import extraction, ingest, streams
from touchline.sources import layouts
from touchline.sources.markup import Page, TagCache


@pytest.fixture(params=["sample_data", "rough_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query, kind, plain",
    [
        (extraction.extract_results, "results", plain_pages.results),
        (extraction.extract_stat_lines, "stats", plain_pages.stat_lines),
        (extraction.extract_standings, "standings", plain_pages.standings),
        (extraction.extract_squad_values, "values", plain_pages.squads),
    ],
)
def test_extraction_matches_reference(spark, data, query, kind, plain):
    expected = plain(plain_pages.read_pages(data, kind))
    assert expected
    assert_same_rows(records(query(spark, data)), expected)


@pytest.mark.parametrize(
    "job, plain, quarantine",
    [
        (ingest.ingest_match_stats, plain_pages.match_table, "rejected_matches"),
        (ingest.ingest_standings, plain_pages.standings_table, "rejected_standings"),
        (ingest.ingest_squad_values, plain_pages.squad_table, "rejected_squad_values"),
    ],
)
def test_ingestion_matches_reference(spark, data, tmp_path, job, plain, quarantine):
    expected = plain(data)
    assert expected
    assert_same_rows(records(job(spark, data, str(tmp_path))), expected)
    rejected = records(spark.read.parquet(f"{tmp_path}/{quarantine}.parquet"))
    assert rejected and all(
        row["reject_reason"] and row["raw_cells"] for row in rejected
    )


def test_extraction_health(spark, data):
    groups = defaultdict(list)
    for page in plain_pages.read_pages(data):
        groups[page["league"], page["season"], page["kind"]].append(page)

    def count_elements(page):
        if page["kind"] == "stats":
            return sum(
                line["label"] is not None for line in plain_pages.stat_lines([page])
            )
        return len(page["elements"] or [])

    expected = []
    for (league, season, kind), pages in groups.items():
        latest = plain_pages.latest_by_url(pages)
        counts = [count_elements(page) for page in latest if page["html"] is not None]
        expected.append(
            {
                "league": league,
                "season": season,
                "kind": kind,
                "fetches": len(pages),
                "urls": len(latest),
                "failed": len(latest) - len(counts),
                "blank": counts.count(0),
                "usable": len(counts) - counts.count(0),
                "row_elements": sum(counts),
            }
        )
    assert_same_rows(records(extraction.page_extraction_health(spark, data)), expected)


def test_streamed_statistics_pages(spark, data):
    pages = plain_pages.read_pages(data, "stats")
    usable_pages = [
        page for page in pages if plain_pages.extract_stat_values(page) is not None
    ]
    columns = ("url", "statistic", "page_id", "home_value", "away_value")
    expected = [
        dict(zip(columns, (page["url"], stat_prefix, page["page_id"], *values)))
        for page in plain_pages.latest_by_url(usable_pages)
        for stat_prefix, values in plain_pages.extract_stat_values(page).items()
    ]
    assert_same_rows(records(streams.stream_stat_pages(spark, data)), expected)


def test_match_reload_appends_new_ids_unless_replacing(spark, tiny_data, tmp_path):
    def load(**options):
        return records(
            ingest.ingest_match_stats(spark, tiny_data, str(tmp_path), **options)
        )

    first, second = load(), load()
    assert (
        len({(row["league"], row["season"], row["id"]) for row in second})
        == 2 * len(first)
        > 0
    )
    assert_same_rows(load(replace=True), first)


def make_squad_page(page_id, league, *ages):
    cells = "<td></td><td><a>Ash</a></td><td></td><td>{}</td><td></td><td>1 mln</td><td>2 mld</td>"
    rows = "".join(f"<tr>{cells.format(age)}</tr>" for age in ages)
    html = f"<table class=items><tbody>{rows}</tbody></table>"
    metadata = {"league": league, "season": "2024/25", "kind": "values", "url": league}
    return {"page_id": page_id, **metadata, "html": html}


def test_squad_load_replaces_only_fetched_seasons(spark, tmp_path):
    def load(name, pages):
        data_dir = write_input(tmp_path / name, raw_pages=pages)
        squads_df = ingest.ingest_squad_values(spark, data_dir, str(tmp_path / "out"))
        return sorted((row.league, row.avg_age) for row in squads_df.collect())

    load(
        "first", [make_squad_page(i, league, "20") for i, league in enumerate("abcde")]
    )
    unchanged = {
        path
        for path in list_data_files(tmp_path / "out")
        if "league_folder=a_" in str(path)
    }
    new_pages = [
        make_squad_page(11, "b", "21", "22"),
        make_squad_page(12, "c", "-"),
        make_squad_page(13, "d"),
        make_squad_page(14, "e") | {"html": "<h1>503</h1>"},
    ]
    assert load("second", new_pages) == [("a", 20), ("b", 21), ("b", 22), ("e", 20)]
    assert load("second", new_pages) == [("a", 20), ("b", 21), ("b", 22), ("e", 20)]
    assert unchanged and unchanged <= list_data_files(tmp_path / "out")


def parse_blocks_after_unclosed_label(suffix):
    markup = (
        f"<div data-testid='wcl-statistics'><div class='wcl-category_7qsgP'>{suffix}"
    )
    return layouts.stats(Page(markup, TagCache()))


# The malformed markup below is synthetic.
@pytest.mark.parametrize(
    "rest, label",
    [
        ("a &amp; <b>b</b>&nbsp;</div>c", "a & b\xa0"),
        ("&am<b></b>p;</div>", "&amp;"),
        ("1 < 2 <3</div>", "1 < 2 <3"),
        ("a</span></p>b</div>c", "ab"),
        ("a<span>b</div>c", "ab"),
        ("a<div/>b<br/>c</DIV >d", "abc"),
        ("a<i title='</div>' x=\">\">b</i></div>", "ab"),
        (
            "a<SCRIPT type=x>'</div>'</SCRIPT >b<style>i{}</style><!-- </div> --></div>",
            "ab",
        ),
        ("a<scripture>b</scripture></div>", "ab"),
        ("cut off", "cut off"),
        ("cut</di", "cut"),
        ("cut<b class='x", "cut"),
        ("cut<!-- off", "cut"),
        ("cut<script>off", "cut"),
    ],
)
def test_extracts_text_from_malformed_markup(rest, label):
    assert parse_blocks_after_unclosed_label(rest) == [[label, None, None]]


@pytest.mark.parametrize(
    "junk", ["<div>", "</p>", "<a x='", "<", "<!--", "<script>", "<a =", "&#"]
)
def test_malformed_markup_is_parsed_in_linear_time(junk):
    start_time = time.monotonic()
    assert len(parse_blocks_after_unclosed_label(junk * 200_000)) == 1
    assert time.monotonic() - start_time < 10


def test_parser_tolerates_oversized_character_reference():
    assert len(parse_blocks_after_unclosed_label("&#" + "9" * 5000 + ";")) == 1
