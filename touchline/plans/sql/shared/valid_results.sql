SELECT * EXCLUDE (result_reason) RENAME (home_goals AS home_score, away_goals AS away_score)
FROM ($checked_results) WHERE result_reason IS NULL
