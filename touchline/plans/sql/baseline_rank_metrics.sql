SELECT
    league, season, count(*) AS teams, avg(abs(rank - prior_rank)) AS mae,
    1 - sum((rank - prior_rank) ** 2) / nullif(count(*) * var_pop(rank), 0) AS r2
FROM ($archive_labels) JOIN ($prior_labels) USING (league, season, team)
GROUP BY league, season
