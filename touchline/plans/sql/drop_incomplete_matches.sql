SELECT
    seq, league, team_name_home, xg_home, total_shots_home, corners_home, yellow_cards_home,
    home_market_value_avg_mil_eur, home_avg_age, goal_difference_home, points_home, rank_home
FROM merged_matches
WHERE NOT (isnan(xg_home) OR isnan(home_market_value_avg_mil_eur) OR isnan(home_avg_age))
    AND total_shots_home IS NOT NULL AND corners_home IS NOT NULL
    AND yellow_cards_home IS NOT NULL AND goal_difference_home IS NOT NULL
    AND points_home IS NOT NULL AND rank_home IS NOT NULL
