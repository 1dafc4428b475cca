SELECT *
FROM (
    SELECT league, season, m.away_team AS home_team, m.home_team AS away_team, min(id) AS stored_id
    FROM match_stats AS m WHERE m.home_team <> m.away_team GROUP BY ALL
)
ANTI JOIN match_stats USING (league, season, home_team, away_team)
