WITH listed AS (
    SELECT * FROM ($valid_results)
    QUALIFY row_number() OVER (
        PARTITION BY league, season, match_id ORDER BY fetch_id DESC, pos DESC
    ) = 1
)
SELECT
    league, season, id, match_id, m.home_team, m.away_team,
    coalesce(l.home_score, m.home_score) AS home_score,
    coalesce(l.away_score, m.away_score) AS away_score,
    CASE
        WHEN l.pos IS NULL OR (l.home_score = m.home_score AND l.away_score = m.away_score)
        THEN 'unchanged' ELSE 'updated'
    END AS action
FROM match_stats AS m LEFT JOIN listed AS l USING (league, season, match_id)
UNION ALL
SELECT
    league, season,
    coalesce(last_id, 0) + row_number() OVER (PARTITION BY league, season ORDER BY fetch_id, pos),
    match_id, home_team, away_team, home_score, away_score, 'inserted'
FROM (SELECT * FROM listed ANTI JOIN match_stats USING (league, season, match_id))
LEFT JOIN ($last_ids) USING (league, season)
