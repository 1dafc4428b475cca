SELECT league, season, id, * EXCLUDE (league, season, id), count(*) OVER same_match AS copies
FROM match_stats
WINDOW same_match AS (
    PARTITION BY league, season, home_team, away_team, home_score, away_score,
        if(home_team IS NULL OR away_team IS NULL, id, NULL)
)
QUALIFY id = min(id) OVER same_match
