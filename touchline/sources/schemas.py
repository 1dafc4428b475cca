"""Declared schemas, as DDL strings."""

from touchline.domain import SIDES, STATISTICS

_FEED_DDL = (
    "fetch_id bigint, pos bigint, league string, season string, fetched_at timestamp"
)
_MATCH_DDL = (
    "home_team string, away_team string, home_score int, away_score int, "
    + ", ".join(
        f"{statistic.stem}_{side} {statistic.data_type}"
        for statistic in STATISTICS
        for side in SIDES
    )
)

SCHEMAS = {
    "raw_pages": """
        page_id bigint, league string, season string, kind string, url string,
        fetched_at timestamp, html string""",
    "result_rows": f"""
        {_FEED_DDL}, home_team string, away_team string, home_score string, away_score string,
        link string""",
    "stat_lines": f"{_FEED_DDL}, match_id string, label string, home_value string, away_value string",
    "standings_rows": f"""
        {_FEED_DDL}, rank string, team_name string, matches_played string, wins string, draws string,
        losses string, goals string, goal_difference string, points string""",
    "squad_value_rows": f"""
        {_FEED_DDL}, team string, avg_age string, market_value_avg string, market_value_total string""",
    "team_aliases": "league string, spelling string, team string",
    "match_stats": f"league string, season string, id bigint, match_id string, {_MATCH_DDL}",
    "merged_matches": f"""
        seq bigint, league string, id bigint, {_MATCH_DDL},
        home_avg_age double, home_market_value_avg_mil_eur double,
        home_market_value_total_mil_eur double,
        away_avg_age double, away_market_value_avg_mil_eur double,
        away_market_value_total_mil_eur double,
        team_name_home string, rank_home int, goal_difference_home int, points_home int""",
    "legacy_matches": """
        row_id bigint, league string, season string, home_team string, away_team string,
        goals_home int, goals_away int, home_xg double, away_xg double,
        poss_home string, poss_away string, home_corners int, away_corners int,
        home_yellows int, away_yellows int, corner_home int, corner_away int,
        passing_home string, passing_away string, formation_home string, formation_away string""",
    "standings": """
        page_id bigint, pos int, league string, season string, rank int, team_name string,
        matches_played int, wins int, draws int, losses int, goals_for int, goals_against int,
        goal_difference int, points int""",
    "squad_values": """
        page_id bigint, pos int, league string, season string, team string, avg_age double,
        market_value_avg_mil_eur double, market_value_total_mil_eur double""",
    "squad_snapshots": """
        league string, season string, fetch_id bigint, pos bigint, team string, avg_age double,
        market_value_avg_mil_eur double, market_value_total_mil_eur double,
        reject_reason string, raw_cells string""",
    "season_points": "league string, season string, team string, points_total bigint, rank int",
    "load_ledger": "league string, season string, fetch_id bigint, listed bigint",
    "season_forecast": """
        league string, team string, matches bigint, points_total bigint, rank int, target int,
        prediction int, p_top5 double, p_mid double, p_releg double""",
}

# Sort keys within each partition, for tables partitioned by league and season.
ROW_ORDER = {
    "match_stats": ["id"],
    "standings": ["page_id", "pos"],
    "squad_values": ["page_id", "pos"],
    "squad_snapshots": ["pos"],
    "season_points": ["rank"],
}
