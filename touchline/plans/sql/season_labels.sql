SELECT *, CASE WHEN rank <= 5 THEN 0 WHEN rank >= 18 THEN 2 ELSE 1 END AS target
FROM (
    SELECT
        league, season, team, sum(points)::BIGINT AS points_total,
        row_number() OVER (PARTITION BY league, season ORDER BY sum(points) DESC, team)::INTEGER
            AS rank
    FROM ($stored_sides) GROUP BY league, season, team
)
