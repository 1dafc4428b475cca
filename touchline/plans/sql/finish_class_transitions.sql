WITH came AS ($prior_labels), went AS ($archive_labels)
SELECT
    season,
    coalesce(['top5', 'mid', 'releg'][prior_target + 1], 'absent') AS from_class,
    coalesce(['top5', 'mid', 'releg'][target + 1], 'absent') AS to_class,
    count(*) AS teams
FROM (SELECT * FROM came FULL JOIN went USING (league, season, team))
SEMI JOIN came USING (league, season)
SEMI JOIN went USING (league, season)
GROUP BY ALL
