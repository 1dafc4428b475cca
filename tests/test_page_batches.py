"""Python workers receive pages in small batches, regardless of partition size."""

import pytest

from tests.helpers import write_input
from touchline.catalog import discover_jobs
from touchline.runtime import ARROW_BATCH_BYTES_CONF
from touchline.sources import pages


@pytest.mark.parametrize(
    "name",
    [
        "extract_results",
        "ingest_match_stats",
        "page_extraction_health",
    ],
)
def test_pages_are_parsed_in_small_batches(
    spark, tmp_path, configure, monkeypatch, name
):
    # Synthetic pages of 200 kB each.
    page = {
        "league": "l",
        "season": "2024/25",
        "kind": "results",
        "html": "x" * 200_000,
    }
    raw_pages = [
        page | {"page_id": page_id, "url": str(page_id)} for page_id in range(60)
    ]
    df_class = type(spark.range(0))
    batch_count = spark.sparkContext.accumulator(0)
    map_in_arrow = df_class.mapInArrow

    def check_batch(batch):
        assert batch.nbytes < 3 * 2**20
        batch_count.add(1)
        return batch

    def spy_map_in_arrow(df, parse, schema):
        return map_in_arrow(
            df, lambda batches: parse(map(check_batch, batches)), schema
        )

    configure({ARROW_BATCH_BYTES_CONF: None})
    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(pages, "_on_all_cores", lambda df: df)
    discover_jobs()[name](spark, write_input(tmp_path, raw_pages=raw_pages)).collect()
    assert batch_count.value >= 4
