SELECT league, season, max(id) AS last_id FROM match_stats GROUP BY league, season
