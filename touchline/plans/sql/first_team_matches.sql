SELECT
    league, row_number() OVER (PARTITION BY league ORDER BY seq)::INTEGER AS place,
    * EXCLUDE (league, is_home, match_no)
FROM ($team_matches) WHERE is_home = 1
QUALIFY place <= 3
