"""Test jobs on a small league with hand-calculated results, and on empty input."""

import pytest

from tests.helpers import write_input
from touchline.catalog import discover_jobs
from touchline.cli import main
from touchline.operators import features
from touchline.operators.team_matches import HOME_FIRST_ORDER, STORED_ORDER
from touchline.plans import inputs
from touchline.sources.schemas import SCHEMAS

# Two seasons of three teams, with a tie on points, a promoted team and a match without a score.
MATCHES = [
    (1, "Ash", "Birch", 0, 1, 0.5, 1.0),
    (2, "Birch", "Dale", 4, 0, 3.0, 0.25),
    (3, "Dale", "Ash", 0, 1, 0.75, 1.5),
    (4, "Birch", "Ash", 0, 1, 1.25, 1.0),
    (5, "Dale", "Birch", 1, 1, 1.0, 1.0),
    (6, "Ash", "Dale", 2, 2, 2.0, 1.5),
    (1, "Ash", "Birch", 1, 2, 1.0, 2.0),
    (2, "Birch", "Cedar", 2, 0, 2.5, 0.5),
    (3, "Cedar", "Ash", 0, 0, 0.25, 0.75),
    (4, "Birch", "Ash", 1, 1, 1.5, 1.0),
    (5, "Cedar", "Birch", 0, 3, 0.5, 2.0),
    (6, "Ash", "Cedar", None, None, None, None),
]
COLUMNS = (
    "id",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "xg_home",
    "xg_away",
)


@pytest.fixture(scope="module")
def league(tmp_path_factory):
    rows = [
        {"seq": i, "league": "l", **dict(zip(COLUMNS, m))}
        for i, m in enumerate(MATCHES)
    ]
    return write_input(tmp_path_factory.mktemp("league"), merged_matches=rows)


@pytest.fixture(scope="module")
def no_rows(tmp_path_factory):
    return write_input(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


def test_points_ranks_and_ratings(spark, league):
    features_df = features.build_preseason_features(inputs.archive_sides(spark, league))
    rows = features_df.select(
        "season", "team", "points_total", "rank", "elo_start"
    ).collect()
    assert sorted(map(tuple, rows)) == [
        ("2023/24", "Ash", 2, 2, None),
        ("2023/24", "Birch", 10, 1, None),
        ("2023/24", "Cedar", 1, 3, None),
        ("2024/25", "Ash", 7, 1, 1975),
        ("2024/25", "Birch", 7, 2, 2000),
        ("2024/25", "Dale", 2, 3, None),
    ]


@pytest.mark.parametrize(
    "order, expected",
    [
        (
            HOME_FIRST_ORDER,
            [(0, -1.0), (4, 1.25), (1, -1.0), (1, 0.0), (3, 1.5), (1, -0.375)],
        ),
        (
            STORED_ORDER,
            [(1, -0.25), (6, 1.5), (1, -1.25), (3, 0.125), (6, 1.625), (0, -1.75)],
        ),
    ],
)
def test_form_after_two_matches(spark, league, order, expected):
    form_df = features.compute_cutoff_form(
        inputs.archive_sides(spark, league), [2], order
    )
    rows = form_df.orderBy("season", "team").select("form5", "xg_diff_mean").collect()
    assert list(map(tuple, rows)) == expected


def test_cli_writes_result_and_passes_options(spark, league, tmp_path):
    io_args = ["--input", league, "--output", str(tmp_path)]
    main(
        [
            "inseason_training_table",
            *io_args,
            "--cutoffs",
            "1",
            "2",
            "--order",
            STORED_ORDER,
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/inseason_training_table.parquet").count() == 12
    )
    untrained_args = ["--iterations", "1", "--learning-rate", "0"]
    reversed_split_args = ["--train-seasons", "2024/25", "--test-season", "2023/24"]
    main(["preseason_finish_forecast", *io_args, *untrained_args, *reversed_split_args])
    forecast = spark.read.parquet(f"{tmp_path}/finish_forecast.parquet")
    expected = dict.fromkeys(["Ash", "Birch", "Cedar"], 1 / 3)
    assert dict(forecast.select("team", "p_mid").collect()) == pytest.approx(expected)


@pytest.mark.parametrize("name", sorted(discover_jobs().keys() - {"score_profiles"}))
def test_empty_tables(spark, no_rows, overlapped, name):
    expected_row_counts = {
        "baseline_cutoff_f1": 6,
        "inseason_cutoff_backtest": 6,
        "stored_order_backtest": 6,
        "season_walk_forward_backtest": 3,
        "preseason_classification_report": 3,
        "table_inventory": sum(len(schema.split(",")) for schema in SCHEMAS.values()),
    }
    rows = overlapped(
        lambda job_name: discover_jobs()[job_name](spark, no_rows).collect()
    )
    assert len(rows) == expected_row_counts.get(name, 0)
