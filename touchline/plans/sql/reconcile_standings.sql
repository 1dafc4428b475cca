WITH computed AS (
    SELECT league, season, team, matches, points_total, rank
    FROM ($season_labels) JOIN ($league_table) USING (league, season, team, points_total)
), published AS (
    SELECT
        league, season, team_name AS team, matches_played AS published_matches,
        points AS published_points, rank AS published_rank
    FROM ($published_lines)
)
SELECT *, CASE
    WHEN published_matches IS NULL THEN 'not_published'
    WHEN matches IS NULL THEN 'no_matches'
    WHEN matches <> published_matches THEN 'matches_differ'
    WHEN points_total <> published_points THEN 'points_differ'
    WHEN rank <> published_rank THEN 'rank_differs'
    ELSE 'agrees'
END AS status
FROM computed FULL JOIN published USING (league, season, team)
