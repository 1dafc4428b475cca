SELECT
    fetch_id, pos, league, season, r.match_id,
    CASE
        WHEN result_reason IS NOT NULL THEN result_reason
        WHEN s.match_id IS NULL THEN 'no_stats'
        WHEN s.reject_reason IS NOT NULL THEN 'bad_stat'
    END AS reason
FROM ($checked_results) AS r
JOIN ($latest_lists) USING (league, season, fetch_id)
LEFT JOIN ($latest_statistics) AS s ON r.match_id = s.match_id
WHERE reason IS NOT NULL
