"""Tests for audits, baselines and joins on small synthetic tables with hand-computed results."""

import math

import pytest

from tests.helpers import assert_same_rows, records, write_input
from touchline.catalog import discover_jobs
from touchline.sources.season_table import SeasonTable
from touchline.sources.tables import read_table, write_table

NOW = "2024/25"
LAST = "2023/24"
EARLIER = "2022/23"
PLACE = {"league": "L", "season": NOW}


def make_match(home, away, home_score=0, away_score=0, **overrides):
    scores = {"home_score": home_score, "away_score": away_score}
    return PLACE | {"home_team": home, "away_team": away} | scores | overrides


def with_match_ids(*matches):
    return [match | {"id": row_id} for row_id, match in enumerate(matches, 1)]


def make_archive_rows(*seasons):
    """Build merged archive rows from per-season match lists, given newest season first."""
    matches = (match for season in seasons for match in with_match_ids(*season))
    return [match | {"seq": 10 * index} for index, match in enumerate(matches)]


def make_matches_for_ranking(teams, season=NOW):
    """Build wins against null opponents so that the teams rank in the given order."""
    wins = enumerate(reversed(teams), 1)
    return [
        make_match(team, None, 1, 0, season=season)
        for count, team in wins
        for _ in range(count)
    ]


def feed(*fetches):
    return [
        PLACE | row | {"fetch_id": fetch_id, "pos": pos}
        for fetch_id, rows in enumerate(fetches, 1)
        for pos, row in enumerate(rows, 1)
    ]


def make_standings_row(team, rank, matches_played, points):
    defaults = {
        "wins": "0",
        "draws": "0",
        "losses": "0",
        "goals": "3:1",
        "goal_difference": "2",
    }
    cells = {
        "rank": f"{rank}.",
        "matches_played": str(matches_played),
        "points": str(points),
    }
    return {"team_name": team} | defaults | cells


def make_squad_row(team, age="25,0", mean="1 mln €", total="20 mln €"):
    return {
        "team": team,
        "avg_age": age,
        "market_value_avg": mean,
        "market_value_total": total,
    }


def listed(home, score, link=None):
    scores = dict(zip(("home_score", "away_score"), score.split("-")))
    link = link or f"https://scores.example/match/{home}1/#/summary"
    return {"home_team": home, "away_team": "Z", "link": link} | scores


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, columns, expected, where="true", **tables):
        result_df = discover_jobs()[job_name](
            spark, write_input(tmp_path, **tables)
        ).filter(where)
        expected_rows = [
            dict(zip(columns.split(), row, strict=True)) for row in expected
        ]
        assert_same_rows(records(result_df.select(*columns.split())), expected_rows)

    return assert_job_output


def test_score_revisions(check):
    """A is revised then reverted, B conflicts within a fetch, and D and E share a malformed link."""
    malformed_link = "https://scores.example/match/x/#/summary/"
    rows = feed(
        [
            listed("A", "1-0"),
            listed("B", "0-0"),
            listed("B", "2-0"),
            listed("C", "1-0"),
        ],
        [
            listed("A", "0-3"),
            listed("B", "2-0"),
            listed("C", "4-0"),
            listed("D", "1-1", malformed_link),
        ],
        [listed("A", "1-0"), listed("E", "5-0", malformed_link)],
    )
    columns = "home_team first_home_score home_score away_score fetches changes_points"
    expected = [("A", 1, 1, 0, 3, True), ("C", 1, 4, 0, 2, False)]
    check("score_revisions", columns, expected, result_rows=rows)


def test_zeroed_value_audit_counts_only_stored_squads(check):
    value_in_thousands = {"mean": "900 tys. €"}
    rejected = [
        make_squad_row("C", age="-", **value_in_thousands),
        make_squad_row("D", total="? mln €", **value_in_thousands),
    ]
    rows = feed(
        [make_squad_row("old", **value_in_thousands)],
        [make_squad_row("A", **value_in_thousands), make_squad_row("B"), *rejected],
    )
    expected = [("market_value_avg", 2, 1, 0.9), ("market_value_total", 2, 0, 0.0)]
    check(
        "zeroed_value_audit",
        "cell squads zeroed lost_mil_eur",
        expected,
        squad_value_rows=rows,
    )


def test_table_inventory_lists_all_tables_and_excludes_metadata(spark, tmp_path, check):
    points = [PLACE | {"team": "A", "rank": 1}, PLACE | {"season": LAST, "team": "A"}]
    points_df = read_table(
        spark, write_input(tmp_path / "in", season_points=points), "season_points"
    )
    table = SeasonTable(spark, str(tmp_path), "season_points")
    table.replace(points_df.filter(f"season = '{NOW}'"), seasons=points_df)
    write_table(spark.range(3), str(tmp_path), "rejected_standings")
    non_null_counts = {
        "league": 1,
        "season": 1,
        "team": 1,
        "points_total": 0,
        "rank": 1,
    }
    expected = [
        ("season_points", name, 1, count) for name, count in non_null_counts.items()
    ]
    expected.append(("rejected_standings", "id", 3, 3))
    check("table_inventory", "table_name column_name rows filled", expected)


def test_validate_match_stats(check):
    matches = with_match_ids(
        make_match(
            "A", "B", total_shots_home=0, shots_on_target_home=3, xg_home=math.nan
        ),
        make_match("A", None, None),
        make_match("A", "A", corners_home=-1, corners_away=-1),
        make_match("A", "B", total_shots_away=2, shots_on_target_away=3),
        make_match("A", "B", possession_home="55%", possession_away="44%"),
        make_match("A", "B", possession_home=" 55.5%% ", possession_away="44.5"),
        make_match("A", "B", possession_home="0%", possession_away="0%"),
        make_match("A", "B", possession_home="nan"),
    )
    expected = [
        (2, "missing_team"),
        (2, "missing_score"),
        (3, "same_team"),
        (3, "negative_value"),
    ]
    expected += [(4, "shots"), (5, "possession"), (8, "possession")]
    check("validate_match_stats", "id rule", expected, match_stats=matches)


def test_reconcile_standings(check):
    """Teams A to E play 5, 4, 3, 2 and 1 matches respectively and win them all."""
    latest = [
        make_standings_row("A", 1, 5, 15),
        make_standings_row("B", 9, 5, 0),
        make_standings_row("C", 9, 3, 6),
        make_standings_row("D", 3, 2, 6),
    ]
    rows = feed(
        [make_standings_row("A", 2, 1, 3), make_standings_row("F", 6, 0, 0)],
        latest,
        [make_standings_row("A", 1, 5, "15*")],
    )
    statuses = "agrees matches_differ points_differ rank_differs not_published no_matches".split()
    tables = {
        "match_stats": with_match_ids(*make_matches_for_ranking("ABCDE")),
        "standings_rows": rows,
    }
    check("reconcile_standings", "team status", zip("ABCDEF", statuses), **tables)


def test_missing_return_fixtures(check):
    pairs = ["AB", "BA", "CA", "CA", "CC", ("B", None), "aB"]
    matches = with_match_ids(*(make_match(*pair) for pair in pairs))
    expected = [("A", "C", 3), ("B", "a", 7)]
    check(
        "missing_return_fixtures",
        "home_team away_team stored_id",
        expected,
        match_stats=matches,
    )


def test_zero_default_audit(check):
    matches = with_match_ids(
        make_match("A", "B", corners_home=0, corners_away=0, xg_home=0.0, xg_away=0.0),
        make_match(
            "A", "B", corners_home=0, corners_away=4, xg_home=math.nan, xg_away=1.0
        ),
        make_match("A", "B", corners_home=5, corners_away=3),
        make_match("A", "B", corners_home=7),
    )
    check(
        "zero_default_audit",
        "statistic matches zero_pairs mean_stored mean_without_zeros",
        [
            ("corners", 3, 1, 4.0, 6.0),
            ("xg", 1, 1, 0.0, None),
            ("possession", 0, 0, None, None),
        ],
        "statistic in ('corners', 'xg', 'possession')",
        match_stats=matches,
    )


def test_cutoff_leakage_audit(check):
    """A plays five away matches, then two home matches that leak because they are numbered first."""
    matches = with_match_ids(
        *[make_match("B", "A")] * 5, make_match("A", "B", 2, 0), make_match("A", "B")
    )
    columns = "cutoff used leaked leaked_points teams_affected"
    expected = [(5, 10, 2, 4, 1), (10, 14, 0, 0, 0)]
    check(
        "cutoff_leakage_audit", columns, expected, "cutoff <= 10", match_stats=matches
    )


def test_home_profile_collisions(check):
    def make_home_match(team, points, rank, xg=1.0):
        stat_names = ("total_shots", "corners", "yellow_cards", "goal_difference")
        stats = {f"{name}_home": 1 for name in stat_names} | {
            "xg_home": xg,
            "home_avg_age": 25.0,
        }
        standings = {"team_name_home": team, "points_home": points, "rank_home": rank}
        return (
            make_match(team, "Z", home_market_value_avg_mil_eur=2.0) | stats | standings
        )

    matches = make_archive_rows(
        [
            make_home_match("A", 50, 4),
            make_home_match("A", 50, 4),
            make_home_match("B", 40, 9),
            make_home_match("C", 30, 15),
        ],
        [
            make_home_match("C", 30, 16, math.nan),
            make_home_match("A", 50, 7),
            make_home_match("B", 41, 9),
        ],
    )
    columns = "team_name_home points_home seasons matches best_rank worst_rank"
    check(
        "home_profile_collisions",
        columns,
        [("A", 50, 2, 3, 4, 7)],
        merged_matches=matches,
    )


def test_baseline_classification_report(check):
    """For the top-five class, F and new team N are false negatives and E is a false positive."""
    matches = with_match_ids(
        *make_matches_for_ranking("ABCFNEG"), *make_matches_for_ranking("ABCDEFG", LAST)
    )
    expected = [
        ("0", 3 / 4, 3 / 5, 2 / 3, 5),
        ("1", 1 / 3, 1 / 2, 2 / 5, 2),
        ("accuracy", None, None, 4 / 7, 7),
        ("macro avg", 13 / 24, 11 / 20, 8 / 15, 7),
        ("weighted avg", 53 / 84, 4 / 7, 62 / 105, 7),
    ]
    columns = "line precision recall f1 support"
    check("baseline_classification_report", columns, expected, match_stats=matches)


def test_baseline_cutoff_f1(check):
    """Six teams tie after five matches, so the name tiebreaker wrongly ranks E fifth and Z sixth."""
    matches = make_archive_rows(make_matches_for_ranking("ZABCDEFGHI"))
    columns = "cutoff teams accuracy weighted_f1"
    expected = [(5, 10, 0.8, 0.8), (10, 10, 1.0, 1.0)]
    check(
        "baseline_cutoff_f1", columns, expected, "cutoff <= 10", merged_matches=matches
    )


def test_baseline_rank_metrics(check):
    """Ranks 1, 3 and 4 are predicted as 3, 1 and 2. X is absent from the middle season."""
    matches = make_archive_rows(
        make_matches_for_ranking("CXAB"),
        make_matches_for_ranking("ABC"),
        make_matches_for_ranking("XA"),
    )
    expected = [(NOW, 3, 2.0, 1 - 12 / (14 / 3)), (LAST, 1, 1.0, None)]
    check(
        "baseline_rank_metrics", "season teams mae r2", expected, merged_matches=matches
    )


def test_finish_class_transitions(check):
    """F replaces E in the top five. Last-placed R leaves the league and new team S finishes last."""
    matches = make_archive_rows(
        make_matches_for_ranking("ABCDFEGHIJKLMNOPQS"),
        make_matches_for_ranking("ABCDEFGHIJKLMNOPQR"),
    )
    transitions = [
        ("top5", "top5", 4),
        ("top5", "mid", 1),
        ("mid", "top5", 1),
        ("mid", "mid", 11),
    ]
    transitions += [("releg", "absent", 1), ("absent", "releg", 1)]
    columns = "season from_class to_class teams"
    expected = [(NOW, *transition) for transition in transitions]
    check("finish_class_transitions", columns, expected, merged_matches=matches)


def test_feature_points_correlation(check):
    """Teams on 9, 6 and 3 points have market values 30, 10 and 20, equal ages and increasing xG."""
    value_by_team = dict(zip("ABC", (30.0, 10.0, 20.0)))
    xg_by_team = dict(zip("ABC", (1.0, 2.0, 3.0)))
    matches = [
        match
        | {
            "home_market_value_total_mil_eur": value_by_team[match["home_team"]],
            "home_avg_age": 25.0,
        }
        | {"xg_home": xg_by_team[match["home_team"]], "xg_away": 0.5}
        for match in make_matches_for_ranking("ABC")
    ]
    columns = "teams value_corr age_corr xg_diff_corr"
    expected = [(3, 0.5, None, -1.0)]
    check(
        "feature_points_correlation",
        columns,
        expected,
        merged_matches=make_archive_rows(matches),
    )


def test_stack_seasons(check):
    current = with_match_ids(
        make_match("A", "B", 1, season=EARLIER),
        make_match("A", "B", 2, xg_home=math.nan),
    )
    base_row = {
        "league": "L",
        "season": EARLIER,
        "home_xg": 0.5,
        "home_corners": 6,
        "corner_home": 2,
    }
    legacy = [
        base_row | {"row_id": 9, "goals_home": 4},
        base_row | {"row_id": 0, "goals_home": 3},
    ]
    expected = [
        (1, NOW, "match_stats", 2, 2, None, None),
        (2, EARLIER, "match_stats", 1, 1, None, None),
        (3, EARLIER, "legacy_matches", 0, 3, 0.5, 6),
        (4, EARLIER, "legacy_matches", 9, 4, 0.5, 6),
    ]
    columns = "seq season source id home_score xg_home corners_home"
    check(
        "stack_seasons", columns, expected, match_stats=current, legacy_matches=legacy
    )


def test_join_squad_values(check):
    """`A FC` has two aliases, B is duplicated, and C appears only in an older fetch."""
    rows = feed(
        [make_squad_row("C")],
        [
            make_squad_row("A FC", "21"),
            make_squad_row("B", "22"),
            make_squad_row("B", "23"),
        ],
    )
    aliases = [
        {"league": "L", "spelling": "A FC", "team": team} for team in ("Z", "A", None)
    ]
    matches = with_match_ids(
        make_match("A", "B"), make_match("C", "A "), make_match(None, "A")
    )
    tables = {"match_stats": matches, "squad_value_rows": rows, "team_aliases": aliases}
    expected = [(1, 21.0, 23.0), (2, None, None), (3, None, 21.0)]
    check("join_squad_values", "id home_avg_age away_avg_age", expected, **tables)


def test_join_standings(check):
    """The later fetch updates A, but its row for B cannot be parsed."""
    rows = feed(
        [make_standings_row("A", 2, 1, 0), make_standings_row("B", 1, 1, 3)],
        [make_standings_row("A", 1, 2, 4), make_standings_row("B", 2, 2, "")],
    )
    tables = {
        "match_stats": with_match_ids(make_match("A", "B"), make_match("a", None)),
        "standings_rows": rows,
    }
    expected = [(1, 1, 4, 1, 3), (2, None, None, None, None)]
    check(
        "join_standings",
        "id rank_home points_home rank_away points_away",
        expected,
        **tables,
    )
