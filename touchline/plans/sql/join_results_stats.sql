SELECT
    league, season, row_number() OVER (PARTITION BY league, season ORDER BY pos) AS id, match_id,
    home_team, away_team, home_score, away_score, s.* EXCLUDE (match_id, reject_reason)
FROM ($valid_results)
JOIN ($latest_lists) USING (league, season, fetch_id)
JOIN ($latest_statistics) AS s USING (match_id)
WHERE reject_reason IS NULL
