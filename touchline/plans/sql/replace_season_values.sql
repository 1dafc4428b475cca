SELECT
    league, season, fetch_id, pos, team, avg_age, market_value_avg_mil_eur,
    market_value_total_mil_eur
FROM ($latest_squads) WHERE reject_reason IS NULL
