WITH matches AS (SELECT * FROM ($load_merged_matches) WHERE season IS NOT NULL),
sides AS (
    SELECT
        seq, 1 AS is_home, league, season, home_team AS team,
        home_market_value_total_mil_eur AS market_value_mil, home_avg_age AS avg_age,
        home_score AS score, away_score AS score_against, xg_home AS xg, xg_away AS xg_against,
        possession_home AS possession, possession_away AS possession_against,
        corners_home AS corners, corners_away AS corners_against,
        yellow_cards_home AS yellow_cards, yellow_cards_away AS yellow_cards_against
    FROM matches
    UNION ALL
    SELECT
        seq, 0, league, season, away_team, away_market_value_total_mil_eur, away_avg_age,
        away_score, home_score, xg_away, xg_home, possession_away, possession_home,
        corners_away, corners_home, yellow_cards_away, yellow_cards_home
    FROM matches
)
SELECT
    seq, is_home, league, season, team,
    row_number() OVER (PARTITION BY league, season, team ORDER BY is_home DESC, seq)::INTEGER
        AS match_no,
    * EXCLUDE (seq, is_home, league, season, team)
FROM sides WHERE team IS NOT NULL
