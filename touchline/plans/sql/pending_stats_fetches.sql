SELECT
    match_id, league, season,
    'https://scores.example/match/' || match_id || '/#/stats/0' AS stats_url,
    min(fetched_at) OVER (PARTITION BY match_id) AS first_listed_at
FROM ($valid_results)
WHERE match_id NOT IN (SELECT match_id FROM match_stats WHERE match_id IS NOT NULL)
    AND match_id NOT IN (SELECT match_id FROM stat_lines WHERE label IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetch_id DESC, pos DESC) = 1
