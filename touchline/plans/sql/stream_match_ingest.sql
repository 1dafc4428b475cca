SELECT
    match_id, league, season, home_team, away_team, home_score, away_score,
    s.* EXCLUDE (match_id, reject_reason)
FROM ($valid_results) JOIN ($latest_statistics) AS s USING (match_id)
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetch_id DESC, pos DESC) = 1
