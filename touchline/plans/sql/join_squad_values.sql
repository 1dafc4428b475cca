WITH squads AS (
    SELECT * FROM ($renamed_squads) WHERE reject_reason IS NULL
    QUALIFY pos = max(pos) OVER (PARTITION BY league, season, team)
)
SELECT
    m.league, m.season, id, home_team, away_team,
    h.avg_age AS home_avg_age,
    h.market_value_avg_mil_eur AS home_market_value_avg_mil_eur,
    h.market_value_total_mil_eur AS home_market_value_total_mil_eur,
    a.avg_age AS away_avg_age,
    a.market_value_avg_mil_eur AS away_market_value_avg_mil_eur,
    a.market_value_total_mil_eur AS away_market_value_total_mil_eur
FROM match_stats AS m
LEFT JOIN squads AS h ON h.league = m.league AND h.season = m.season AND h.team = home_team
LEFT JOIN squads AS a ON a.league = m.league AND a.season = m.season AND a.team = away_team
