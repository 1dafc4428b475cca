SELECT
    fetch_id, pos, league, season, fetched_at,
    trim(home_team, $blanks) AS home_team,
    trim(away_team, $blanks) AS away_team,
    try_cast(regexp_extract(trim(home_score, $blanks), $integer) AS INTEGER) AS home_goals,
    try_cast(regexp_extract(trim(away_score, $blanks), $integer) AS INTEGER) AS away_goals,
    string_split(trim(link, $blanks), '/')[-3] AS match_id,
    CASE
        WHEN r.home_team || r.away_team || home_score || away_score || link IS NULL
            THEN 'missing_field'
        WHEN match_id IS NULL THEN 'bad_link'
        WHEN home_goals IS NULL OR away_goals IS NULL THEN 'bad_score'
    END AS result_reason
FROM (SELECT DISTINCT * FROM result_rows) AS r
