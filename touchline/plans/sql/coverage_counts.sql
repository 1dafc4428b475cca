WITH seasons AS (
    SELECT league, season, 2 * matches AS season_rows
    FROM ($segment_seasons) WHERE season IS NOT NULL
)
SELECT
    league, season, team, count(*) AS team_rows, count(*) FILTER (is_home = 1) AS home_rows,
    season_rows, (SELECT sum(season_rows) FROM seasons)::BIGINT AS total_rows
FROM ($team_matches) JOIN seasons USING (league, season)
GROUP BY league, season, team, season_rows
