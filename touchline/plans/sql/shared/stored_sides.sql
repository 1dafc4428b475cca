SELECT
    *,
    CASE WHEN score > score_against THEN 3 WHEN score = score_against THEN 1 ELSE 0 END AS points,
    row_number() OVER (PARTITION BY league, season, team ORDER BY id, is_home DESC) AS stored_no,
    row_number() OVER (PARTITION BY league, season, team ORDER BY is_home DESC, id) AS match_no,
    count(*) OVER (PARTITION BY league, season, team) AS played
FROM (
    SELECT
        league, season, id, 1 AS is_home, home_team AS team, away_team AS opponent,
        home_score AS score, away_score AS score_against,
        if(isnan(xg_home), NULL, xg_home) - if(isnan(xg_away), NULL, xg_away) AS xg_diff
    FROM match_stats
    UNION ALL
    SELECT
        league, season, id, 0, away_team, home_team, away_score, home_score,
        if(isnan(xg_away), NULL, xg_away) - if(isnan(xg_home), NULL, xg_home)
    FROM match_stats
)
WHERE team IS NOT NULL
