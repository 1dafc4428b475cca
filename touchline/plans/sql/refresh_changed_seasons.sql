WITH sides AS (
    SELECT
        league, season, refreshed,
        unnest([home_team, away_team]) AS team,
        unnest([home_score, away_score]) AS score,
        unnest([away_score, home_score]) AS score_against
    FROM (
        SELECT *, bool_or(action <> 'unchanged') OVER (PARTITION BY league, season) AS refreshed
        FROM ($upsert_match_scores)
    )
)
SELECT
    league, season, team,
    3 * count(*) FILTER (score > score_against) + count(*) FILTER (score = score_against)
        AS points_total,
    row_number() OVER (PARTITION BY league, season ORDER BY points_total DESC, team)::INTEGER
        AS rank,
    refreshed
FROM sides WHERE team IS NOT NULL GROUP BY league, season, team, refreshed
