SELECT
    league, season, team, market_value_mil, avg_age,
    2000 - 25 * (prior_rank - 1) AS elo_start, target
FROM ($last_three_squad_means)
JOIN ($archive_labels) USING (league, season, team)
LEFT JOIN ($prior_labels) USING (league, season, team)
