WITH texts AS (
    SELECT row_id, 'poss' AS statistic, poss_home AS home, poss_away AS away FROM legacy_matches
    UNION ALL SELECT row_id, 'passing', passing_home, passing_away FROM legacy_matches
    UNION ALL SELECT row_id, 'formation', formation_home, formation_away FROM legacy_matches
)
SELECT
    row_id, statistic,
    try_cast(regexp_extract(rtrim(trim(home, $blanks), '%'), $decimal) AS DOUBLE) AS home_percent,
    try_cast(regexp_extract(rtrim(trim(away, $blanks), '%'), $decimal) AS DOUBLE) AS away_percent
FROM texts
QUALIFY bool_or(contains(home, '%')) OVER (PARTITION BY statistic)
