SELECT
    row_id, league, season, home_team, away_team,
    goals_home AS home_score, goals_away AS away_score,
    if(isnan(home_xg), NULL, home_xg) AS xg_home,
    if(isnan(away_xg), NULL, away_xg) AS xg_away,
    poss_home AS possession_home, poss_away AS possession_away,
    home_corners AS corners_home, away_corners AS corners_away,
    home_yellows AS yellow_cards_home, away_yellows AS yellow_cards_away
FROM legacy_matches
