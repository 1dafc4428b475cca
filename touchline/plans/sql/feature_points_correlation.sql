WITH teams AS (
    SELECT
        league, season, sum(points) AS points, avg(market_value_mil) AS value,
        avg(avg_age) AS age, avg(xg - xg_against) AS xg_diff
    FROM ($archive_sides) GROUP BY league, season, team
)
SELECT
    league, season, count(*) AS teams,
    CASE WHEN count(value) >= 3 AND max(value) - min(value) >= 1e-9
        AND count(DISTINCT points) FILTER (value IS NOT NULL) > 1
        THEN corr(value, points)
    END AS value_corr,
    CASE WHEN count(age) >= 3 AND max(age) - min(age) >= 1e-9
        AND count(DISTINCT points) FILTER (age IS NOT NULL) > 1
        THEN corr(age, points)
    END AS age_corr,
    CASE WHEN count(xg_diff) >= 3 AND max(xg_diff) - min(xg_diff) >= 1e-9
        AND count(DISTINCT points) FILTER (xg_diff IS NOT NULL) > 1
        THEN corr(xg_diff, points)
    END AS xg_diff_corr
FROM teams GROUP BY league, season
