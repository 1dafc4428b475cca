WITH listings AS (
    SELECT * FROM ($valid_results)
    QUALIFY row_number() OVER (
        PARTITION BY league, season, match_id, home_team, away_team, fetch_id ORDER BY pos DESC
    ) = 1
)
SELECT
    league, season, match_id, home_team, away_team,
    arg_min(l.home_score, fetch_id) AS first_home_score,
    arg_min(l.away_score, fetch_id) AS first_away_score,
    arg_max(l.home_score, fetch_id) AS home_score,
    arg_max(l.away_score, fetch_id) AS away_score,
    count(*) AS fetches,
    count(DISTINCT sign(l.home_score::BIGINT - l.away_score)) > 1 AS changes_points
FROM listings AS l
GROUP BY league, season, match_id, home_team, away_team
HAVING count(DISTINCT (l.home_score, l.away_score)) > 1
