"""Test team alias resolution and suggestions. All club names are fictional."""

import random
from collections import defaultdict

import pytest

from tests.helpers import assert_same_rows, read_input, records, write_input
from touchline.plans.merging import (
    resolve_team_aliases,
    suggest_team_aliases,
    unmatched_team_names,
)
from touchline.runtime import TASK_ROWS_CONF


def reference_clubs(folder):
    neighbours = defaultdict(set)
    for alias in read_input(folder, "team_aliases"):
        names = {alias["spelling"], alias["team"]} - {None}
        for name in names:
            neighbours[alias["league"], name] |= names
    matches = read_input(folder, "match_stats")
    result_teams = {
        (m["league"], m[side]) for m in matches for side in ("home_team", "away_team")
    }
    rows = []
    for league, name in neighbours:
        component, frontier = set(), {name}
        while frontier:
            component |= frontier
            frontier = {
                neighbour
                for member in frontier
                for neighbour in neighbours[league, member]
            } - component
        names_in_results = [
            member for member in component if (league, member) in result_teams
        ]
        resolved = {
            "canonical": min(names_in_results or component),
            "club_names": len(component),
        }
        rows.append(
            {
                "league": league,
                "name": name,
                **resolved,
                "in_results": bool(names_in_results),
            }
        )
    return rows


@pytest.fixture
def long_chains(tmp_path, configure):
    """Write a league's alias graph that exceeds the task row limit: a sorted chain, shuffled cycle and star."""
    configure({TASK_ROWS_CONF: 20})
    chain = [f"c{n:03d}" for n in range(130)]
    cycle = random.Random(5).sample([f"y{n:03d}" for n in range(70)], 70)
    edges = [*zip(chain, chain[1:]), *zip(cycle, cycle[1:] + cycle[:1])]
    edges += [("zhub", f"h{n}") for n in range(40)] + [
        ("self", "self"),
        ("alone", None),
    ]
    aliases = [
        {"league": league, "spelling": spelling, "team": team}
        for league, league_edges in (
            ("large", edges + edges[:5]),
            ("small", edges[:10]),
        )
        for spelling, team in league_edges
    ]
    match = {"league": "large", "season": "2024/25", "id": 1, "away_team": "c077"}
    return write_input(tmp_path, team_aliases=aliases, match_stats=[match])


@pytest.mark.parametrize("tables", ["sample_data", "rough_data", "long_chains"])
def test_resolved_aliases_match_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(
        records(resolve_team_aliases(spark, folder)), reference_clubs(folder)
    )


@pytest.mark.parametrize("tables", ["sample_data", "rough_data"])
def test_suggestions_have_one_row_per_unmatched_squad_and_use_same_season_teams(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    unmatched = (
        unmatched_team_names(spark, folder).filter("only_in = 'squads'").collect()
    )
    suggestions = suggest_team_aliases(spark, folder).collect()
    assert sorted(row[:3] for row in suggestions) == sorted(
        row[:3] for row in unmatched
    )
    teams = {
        (match["league"], match["season"], match[side])
        for match in read_input(folder, "match_stats")
        for side in ("home_team", "away_team")
    }
    for row in suggestions:
        assert 0 <= row.similarity <= 1
        assert (
            row.suggested_team is None
            or (row.league, row.season, row.suggested_team) in teams
        )


def test_suggestions_recover_held_out_aliases(spark, sample_data, tmp_path):
    tables = {
        name: read_input(sample_data, name)
        for name in ("match_stats", "squad_value_rows")
    }
    result_teams = {
        (m["league"], m["season"], m["home_team"]) for m in tables["match_stats"]
    }
    expected_teams = defaultdict(set)
    for alias in read_input(sample_data, "team_aliases"):
        expected_teams[alias["league"], alias["spelling"]].add(alias["team"])

    suggestions = suggest_team_aliases(
        spark, write_input(tmp_path, team_aliases=[], **tables)
    )
    is_correct = [
        row.suggested_team in expected_teams[row.league, row.name]
        for row in suggestions.collect()
        if any(
            (row.league, row.season, team) in result_teams
            for team in expected_teams[row.league, row.name]
        )
    ]
    assert len(is_correct) > 100
    assert sum(is_correct) / len(is_correct) > 0.98


def test_suggestions_handle_spelling_variants(spark, tmp_path):
    expected = {
        "KS ŻAGIEL ŁĄKA": "Żagiel Łąka",
        "Zagiel Laka II": "Żagiel Łąka II",
        "Rovers Ashby S.A.": "Ashby Rovers",
        "Ashby Twon": "Ashby Town",
        "Birchfield": "Birchfield United",
        "Cedarholm Utd (1999)": "Cedarholm United",
        "Old Mill": "Dalewick",
        "FC": "F.C.",
        "???": None,
    }
    league_season = {"league": "l", "season": "2024/25"}
    teams = [*filter(None, expected.values()), "Ashby Town", "ASHBY TOWN"]
    alias_chain = [
        ("Mill", "Old Mill"),
        ("Old Mill", "New Mill"),
        ("New Mill", "Dalewick"),
    ]
    squads = [name.replace("Old Mill", "Mill") for name in expected]
    folder = write_input(
        tmp_path,
        match_stats=[
            {**league_season, "id": i, "home_team": team}
            for i, team in enumerate(teams)
        ],
        squad_value_rows=[
            {**league_season, "fetch_id": 1, "pos": i, "team": name}
            for i, name in enumerate(squads)
        ],
        team_aliases=[
            {"league": "l", "spelling": old, "team": new} for old, new in alias_chain
        ],
    )
    suggestions = suggest_team_aliases(spark, folder).select("name", "suggested_team")
    assert dict(suggestions.collect()) == expected
