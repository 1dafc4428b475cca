SELECT
    row_number() OVER (ORDER BY league, season, team)::INTEGER AS place,
    league, season, team, matches
FROM ($league_table) QUALIFY place <= 5
