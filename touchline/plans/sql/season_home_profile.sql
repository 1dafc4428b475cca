SELECT
    league, team_name_home, points_home, season, count(*) AS matches,
    avg(xg_home) AS xg_home,
    avg(total_shots_home) AS total_shots_home,
    avg(corners_home) AS corners_home,
    avg(yellow_cards_home) AS yellow_cards_home,
    avg(home_market_value_avg_mil_eur) AS home_market_value_avg_mil_eur,
    avg(home_avg_age) AS home_avg_age,
    max(goal_difference_home) AS goal_difference_home,
    max(rank_home) AS rank_home
FROM ($drop_incomplete_matches) JOIN (SELECT seq, season FROM ($archive_blocks)) USING (seq)
WHERE season IS NOT NULL AND team_name_home IS NOT NULL
GROUP BY league, team_name_home, points_home, season
