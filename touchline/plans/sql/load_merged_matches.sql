SELECT
    seq, league, season, id, home_team, away_team, home_score, away_score,
    if(isnan(xg_home), NULL, xg_home) AS xg_home,
    if(isnan(xg_away), NULL, xg_away) AS xg_away,
    try_cast(regexp_extract(rtrim(trim(possession_home, $blanks), '%'), $decimal) AS DOUBLE)
        AS possession_home,
    try_cast(regexp_extract(rtrim(trim(possession_away, $blanks), '%'), $decimal) AS DOUBLE)
        AS possession_away,
    total_shots_home, total_shots_away,
    shots_on_target_home, shots_on_target_away,
    big_chances_home, big_chances_away,
    corners_home, corners_away,
    yellow_cards_home, yellow_cards_away,
    if(isnan(home_avg_age), NULL, home_avg_age) AS home_avg_age,
    if(isnan(home_market_value_avg_mil_eur), NULL, home_market_value_avg_mil_eur)
        AS home_market_value_avg_mil_eur,
    if(isnan(home_market_value_total_mil_eur), NULL, home_market_value_total_mil_eur)
        AS home_market_value_total_mil_eur,
    if(isnan(away_avg_age), NULL, away_avg_age) AS away_avg_age,
    if(isnan(away_market_value_avg_mil_eur), NULL, away_market_value_avg_mil_eur)
        AS away_market_value_avg_mil_eur,
    if(isnan(away_market_value_total_mil_eur), NULL, away_market_value_total_mil_eur)
        AS away_market_value_total_mil_eur,
    team_name_home, rank_home, goal_difference_home, points_home
FROM ($archive_blocks)
