"""Tests for finish forecasts: output structure, held-out season performance and data leakage."""

import math
from collections import Counter, defaultdict
from statistics import mean

import pytest

from tests import plain_pages
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    read_input,
    records,
    run_reference_sql,
    write_input,
)
from touchline.models.finish import PROBABILITY_COLUMNS
from touchline.plans import end_to_end, features, forecasts


def get_expected_rows(name, data_dir, season=None):
    rows = run_reference_sql(name, data_dir).to_pylist()
    return [row for row in rows if season in (None, row["season"])]


def select_columns(rows, *columns):
    return [{column: row[column] for column in columns} for row in rows]


def weighted_f1(confusion):
    total = 0.0
    for label in range(3):
        support = sum(confusion[3 * label : 3 * label + 3])
        predicted = sum(confusion[label::3])
        total += support * 2 * confusion[4 * label] / max(support + predicted, 1)
    return total / sum(confusion)


def majority_class_f1(data_dir):
    teams = get_expected_rows("preseason_training_table", data_dir)
    (majority_class, _), *_ = Counter(
        t["target"] for t in teams if t["season"] < "2024/25"
    ).most_common()
    confusion = Counter(
        3 * team["target"] + majority_class
        for team in teams
        if team["season"] == "2024/25"
    )
    return weighted_f1([confusion[cell] for cell in range(9)])


def assert_valid_probabilities(rows):
    assert rows
    for row in rows:
        probabilities = [row[name] for name in PROBABILITY_COLUMNS]
        assert min(probabilities) >= 0 and sum(probabilities) == pytest.approx(
            1, abs=1e-9
        )
        assert row["prediction"] == probabilities.index(max(probabilities))


def assert_top_class_separated(rows):
    def mean_by_class(column):
        return [
            mean(row[column] for row in rows if row["target"] == label)
            for label in range(3)
        ]

    assert mean_by_class("p_top5")[0] == max(mean_by_class("p_top5"))
    assert mean_by_class("p_releg")[0] == min(mean_by_class("p_releg"))


def with_swapped_scores(matches, should_swap):
    return [
        (
            m | {"home_score": m["away_score"], "away_score": m["home_score"]}
            if should_swap(m)
            else m
        )
        for m in reversed(matches)
    ]


@pytest.fixture(scope="module")
def forecast_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("forecast"))


@pytest.fixture(scope="module")
def forecast(spark, sample_data, forecast_folder):
    return records(
        forecasts.preseason_finish_forecast(spark, sample_data, forecast_folder)
    )


def test_preseason_forecast_writes_reports(sample_data, forecast, forecast_folder):
    counts = read_input(forecast_folder, "team_match_counts")
    team_match_count = run_reference_sql("team_matches", sample_data).num_rows
    assert (
        sum(row["team_matches"] for row in counts if row["team"] is None)
        == team_match_count
    )
    assert sum(row["team_matches"] for row in counts) == 2 * team_match_count
    report = {
        row["line"]: row for row in read_input(forecast_folder, "classification_report")
    }
    assert report["accuracy"]["f1"] == mean(
        row["target"] == row["prediction"] for row in forecast
    )
    assert max(row["place"] for row in read_input(forecast_folder, "top_ten")) == 10


def test_preseason_forecast_ignores_test_scores_row_order_and_partitioning(
    spark, sample_data, forecast, tmp_path, configure
):
    holdout_seqs = {
        row["seq"]
        for row in get_expected_rows("load_merged_matches", sample_data, "2024/25")
    }
    matches = read_input(sample_data, "merged_matches")
    modified_matches = with_swapped_scores(
        matches, lambda match: match["seq"] in holdout_seqs
    )
    configure({"spark.sql.shuffle.partitions": 3})
    data_dir = write_input(tmp_path, merged_matches=modified_matches)
    rerun_df = forecasts.preseason_finish_forecast(spark, data_dir)
    columns = ("league", "team", *PROBABILITY_COLUMNS)
    assert_same_rows(
        select_columns(records(rerun_df), *columns), select_columns(forecast, *columns)
    )


def test_top_ten_returns_highest_probability_teams_per_league(
    spark, sample_data, forecast
):
    rows_by_league = defaultdict(list)
    for row in sorted(forecast, key=lambda row: (-row["p_top5"], row["team"])):
        rows_by_league[row["league"]].append(
            row | {"place": len(rows_by_league[row["league"]]) + 1}
        )
    top_rows = [row for rows in rows_by_league.values() for row in rows[:10]]
    expected = select_columns(top_rows, "league", "place", "team", *PROBABILITY_COLUMNS)
    assert_same_rows(records(forecasts.top_ten_forecast(spark, sample_data)), expected)


def test_calibration_groups_forecast_by_probability_band(spark, sample_data, forecast):
    bands = defaultdict(list)
    for row in forecast:
        for label, name in enumerate(PROBABILITY_COLUMNS):
            bands[label, min(int(row[name] * 10), 9)].append(
                (row[name], row["target"] == label)
            )
    expected = [
        {
            "target": label,
            "band": band,
            "teams": len(pairs),
            "mean_probability": mean(probability for probability, _ in pairs),
            "observed_share": mean(float(observed) for _, observed in pairs),
            "brier_score": mean(
                (probability - observed) ** 2 for probability, observed in pairs
            ),
        }
        for (label, band), pairs in bands.items()
    ]
    assert_same_rows(
        records(forecasts.forecast_calibration(spark, sample_data)), expected
    )


def test_walk_forward_without_training_or_test_rows(spark, tmp_path):
    match = {"seq": 1, "league": "l", "id": 1, "home_team": "Ash", "away_team": "Birch"}
    data_dir = write_input(tmp_path, merged_matches=[match])
    folds_df = forecasts.season_walk_forward_backtest(spark, data_dir)
    assert sorted(map(tuple, folds_df.collect())) == [
        ("2022/23", 0, 0, None, None),
        ("2023/24", 0, 0, None, None),
        ("2024/25", 0, 2, None, None),
    ]


def test_running_season_forecast_ignores_current_season_scores(
    spark, sample_data, tmp_path
):
    rows = records(forecasts.running_season_forecast(spark, sample_data))
    assert_valid_probabilities(rows)
    ratings = get_expected_rows("prior_season_rating", sample_data, "2025/26")
    elo_by_team = {(row["league"], row["team"]): row["elo_start"] for row in ratings}
    teams = select_columns(
        get_expected_rows("season_labels", sample_data, "2025/26"), "league", "team"
    )
    expected = [
        team | {"elo_start": elo_by_team.get(tuple(team.values()))} for team in teams
    ]
    assert_same_rows(select_columns(rows, "league", "team", "elo_start"), expected)

    tables = {
        name: read_input(sample_data, name)
        for name in ("squad_value_rows", "team_aliases")
    }
    matches = read_input(sample_data, "match_stats")
    modified_matches = with_swapped_scores(
        matches, lambda match: match["season"] == "2025/26"
    )
    data_dir = write_input(tmp_path, match_stats=modified_matches, **tables)
    assert_same_rows(records(forecasts.running_season_forecast(spark, data_dir)), rows)


@pytest.mark.parametrize(
    "job",
    [
        forecasts.inseason_finish_probabilities,
        forecasts.running_season_forecast,
        end_to_end.pages_to_forecast,
    ],
)
def test_forecasts_handle_dirty_data(spark, rough_data, job):
    assert_valid_probabilities(records(job(spark, rough_data)))


def test_pages_to_forecast_resumes_after_interruption(
    spark, sample_data, tmp_path, monkeypatch
):
    out_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch:
        original_mark = end_to_end.mark

        def interrupt_before_marking_standings(session, location):
            if location.endswith("standings"):
                raise InterruptedError
            original_mark(session, location)

        patch.setattr(end_to_end, "mark", interrupt_before_marking_standings)
        with pytest.raises(InterruptedError):
            end_to_end.pages_to_forecast(spark, sample_data, out_dir)
    match_files = list_data_files(f"{out_dir}/match_stats.parquet")

    rows = records(end_to_end.pages_to_forecast(spark, sample_data, out_dir))
    assert list_data_files(f"{out_dir}/match_stats.parquet") == match_files
    standings_count = spark.read.parquet(f"{out_dir}/standings.parquet").count()
    assert standings_count == len(plain_pages.standings_table(sample_data))
    assert_valid_probabilities(rows)
    reference_dir = write_input(
        tmp_path / "plain", match_stats=plain_pages.match_table(sample_data)
    )
    columns = ("league", "team", "points_total", "rank", "target")
    assert_same_rows(
        select_columns(rows, *columns),
        select_columns(
            get_expected_rows("season_labels", reference_dir, "2024/25"), *columns
        ),
    )

    output_files = list_data_files(out_dir)
    assert_same_rows(
        records(end_to_end.pages_to_forecast(spark, sample_data, out_dir)), rows
    )
    assert list_data_files(out_dir) == output_files
