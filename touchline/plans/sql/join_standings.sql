WITH lines AS ($published_lines)
SELECT
    m.league, m.season, id, home_team, away_team,
    h.team_name AS team_name_home,
    h.rank AS rank_home,
    h.goal_difference AS goal_difference_home,
    h.points AS points_home,
    a.team_name AS team_name_away,
    a.rank AS rank_away,
    a.goal_difference AS goal_difference_away,
    a.points AS points_away
FROM match_stats AS m
LEFT JOIN lines AS h ON h.league = m.league AND h.season = m.season AND h.team_name = home_team
LEFT JOIN lines AS a ON a.league = m.league AND a.season = m.season AND a.team_name = away_team
