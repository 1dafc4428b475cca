SELECT
    league, season, team, count(*)::INTEGER AS matches_used,
    avg(market_value_mil) AS market_value_mil, avg(avg_age) AS avg_age
FROM ($archive_sides) WHERE match_no > played - 3
GROUP BY league, season, team
