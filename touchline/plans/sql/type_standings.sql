WITH judged AS (
    SELECT * EXCLUDE (fetched_at), CASE
        WHEN rank IS NULL THEN 'rank'
        WHEN team_name IS NULL THEN 'team_name'
        WHEN matches_played IS NULL THEN 'matches_played'
        WHEN wins IS NULL THEN 'wins'
        WHEN draws IS NULL THEN 'draws'
        WHEN losses IS NULL THEN 'losses'
        WHEN goals_for IS NULL OR goals_against IS NULL THEN 'goals'
        WHEN goal_difference IS NULL THEN 'goal_difference'
        WHEN points IS NULL THEN 'points'
    END AS reject_reason
    FROM ($standings_numbers)
)
SELECT * FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT fetch_id, pos, league, season, team_name, reject_reason
FROM judged WHERE reject_reason IS NOT NULL
