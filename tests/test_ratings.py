"""Test Elo ratings against a sequential replay and team strengths against a dense linear solve."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import assert_same_rows, read_input, records, write_input
from touchline.operators import elo
from touchline.plans.tables import elo_match_ratings, opponent_adjusted_xg
from touchline.runtime import CHUNK_ROWS_CONF, TASK_ROWS_CONF
from touchline.sources.tables import read_table


def read_valid_matches(data_dir):
    matches = sorted(
        read_input(data_dir, "match_stats"), key=lambda m: (m["season"], m["id"])
    )
    return [m for m in matches if len({m["home_team"], m["away_team"]} - {None}) == 2]


def reference_elo(data_dir):
    ratings, rows = defaultdict(lambda: 1500.0), {}
    for match in read_valid_matches(data_dir):
        if None in (match["home_score"], match["away_score"]):
            continue
        home, away = (
            (match["league"], match[f"{side}_team"]) for side in ("home", "away")
        )
        expected = 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / 400))
        home_delta = 20 * (
            (np.sign(match["home_score"] - match["away_score"]) + 1) / 2 - expected
        )
        for (league, team), delta in ((home, home_delta), (away, -home_delta)):
            key = {"league": league, "season": match["season"], "team": team}
            initial_row = key | {"matches": 0, "rating_start": ratings[league, team]}
            row = rows.setdefault(tuple(key.values()), initial_row)
            ratings[league, team] += float(delta)
            row |= {"matches": row["matches"] + 1, "rating_end": ratings[league, team]}
    return list(rows.values())


def reference_strengths(data_dir):
    seasons = defaultdict(list)
    for m in read_valid_matches(data_dir):
        if all(
            xg is not None and math.isfinite(xg) for xg in (m["xg_home"], m["xg_away"])
        ):
            xg_diff = m["xg_home"] - m["xg_away"]
            home, away = m["home_team"], m["away_team"]
            seasons[m["league"], m["season"]] += [
                (home, away, xg_diff),
                (away, home, -xg_diff),
            ]
    rows = []
    for (league, season), team_matches in seasons.items():
        team_index = {
            team: i for i, team in enumerate({match[0] for match in team_matches})
        }
        matrix = np.eye(len(team_index))
        totals = np.zeros(len(team_index))
        for team, opponent, xg_diff in team_matches:
            matrix[team_index[team], team_index[team]] += 1
            matrix[team_index[team], team_index[opponent]] -= 1
            totals[team_index[team]] += xg_diff
        strengths = np.linalg.solve(matrix, totals)
        for team, i in team_index.items():
            match_count = int(matrix[i, i]) - 1
            key = {
                "league": league,
                "season": season,
                "team": team,
                "matches": match_count,
            }
            rows.append(
                key
                | {"xg_diff_mean": totals[i] / match_count, "strength": strengths[i]}
            )
    return rows


@pytest.fixture
def pooled_data(tmp_path, configure):
    """Write a small league and a large league made of six disconnected team pools.

    Five pools are small, and the sixth exceeds the per-task row limit.
    """
    configure({TASK_ROWS_CONF: 60, CHUNK_ROWS_CONF: 150})
    rng = random.Random(3)
    pools = [
        ("small", "s"),
        *(("large", pool) for pool in "abcde"),
        *[("large", "huge")] * 6,
    ]
    matches = []
    for match_id in range(400):
        league, pool = rng.choice(pools)
        match = {
            "league": league,
            "season": rng.choice(["2023/24", "2024/25"]),
            "id": match_id,
        }
        for side in ("home", "away"):
            match[f"{side}_team"] = f"{pool}{rng.randrange(9)}"
            match[f"{side}_score"] = rng.randrange(3)
            match[f"xg_{side}"] = math.inf if rng.random() < 0.02 else 3 * rng.random()
        matches.append(match)
    return write_input(tmp_path, match_stats=matches)


@pytest.fixture(params=["sample_data", "rough_data", "pooled_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_elo_ratings_match_reference(spark, data):
    assert_same_rows(records(elo_match_ratings(spark, data)), reference_elo(data))


def test_each_chunk_of_large_pool_is_replayed_once(spark, pooled_data, monkeypatch):
    original_replay = elo._replay
    calls = spark.sparkContext.accumulator(0)
    match_count = spark.sparkContext.accumulator(0)

    def spy_replay(matches, *args):
        calls.add(1)
        match_count.add(len(matches))
        return original_replay(matches, *args)

    monkeypatch.setattr(elo, "_replay", spy_replay)
    matches_df = read_table(spark, pooled_data, "match_stats")
    pool_df = matches_df.filter("home_team like 'huge%' and home_team != away_team")
    elo.compute_elo_ratings(pool_df).collect()
    assert (match_count.value, calls.value) == (
        pool_df.count(),
        math.ceil(pool_df.count() / 60),
    )
    assert calls.value > 2


def test_strengths_match_reference(spark, data):
    assert_same_rows(
        records(opponent_adjusted_xg(spark, data)), reference_strengths(data), 1e-6
    )
