SELECT
    league, season, team, matches, points_total, goals_for - goals_against AS goal_difference, rank
FROM ($league_table) JOIN ($season_labels) USING (league, season, team, points_total)
