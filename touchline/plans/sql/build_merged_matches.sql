SELECT
    league, season, id, row_number() OVER (PARTITION BY league ORDER BY season DESC, id) AS seq,
    m.* EXCLUDE (league, season, id),
    s.* EXCLUDE (league, season, id, home_team, away_team),
    team_name_home, rank_home, goal_difference_home, points_home
FROM match_stats AS m
JOIN ($join_squad_values) AS s USING (league, season, id)
JOIN ($join_standings) USING (league, season, id)
