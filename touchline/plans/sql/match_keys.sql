SELECT DISTINCT
    fetch_id, pos, league, season,
    string_split(trim(link, $blanks), '/')[-3] AS match_id,
    'https://scores.example/match/' || match_id || '/#/stats/0' AS stats_url
FROM result_rows
