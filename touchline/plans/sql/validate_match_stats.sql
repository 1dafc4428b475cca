WITH m AS (
    SELECT
        *,
        try_cast(regexp_extract(rtrim(trim(possession_home, $blanks), '%'), $decimal) AS DOUBLE)
            AS home_share,
        try_cast(regexp_extract(rtrim(trim(possession_away, $blanks), '%'), $decimal) AS DOUBLE)
            AS away_share
    FROM match_stats
)
SELECT league, season, id, 'missing_team' AS rule
FROM m WHERE home_team IS NULL OR away_team IS NULL
UNION ALL
SELECT league, season, id, 'same_team' FROM m WHERE home_team = away_team
UNION ALL
SELECT league, season, id, 'missing_score' FROM m WHERE home_score IS NULL OR away_score IS NULL
UNION ALL
SELECT league, season, id, 'negative_value' FROM m
WHERE home_score < 0 OR away_score < 0
    OR xg_home < 0 OR xg_away < 0
    OR total_shots_home < 0 OR total_shots_away < 0
    OR shots_on_target_home < 0 OR shots_on_target_away < 0
    OR big_chances_home < 0 OR big_chances_away < 0
    OR corners_home < 0 OR corners_away < 0
    OR yellow_cards_home < 0 OR yellow_cards_away < 0
UNION ALL
SELECT league, season, id, 'shots' FROM m
WHERE shots_on_target_home > nullif(total_shots_home, 0)
    OR shots_on_target_away > nullif(total_shots_away, 0)
UNION ALL
SELECT league, season, id, 'possession' FROM m
WHERE (possession_home IS NOT NULL AND home_share IS NULL)
    OR (possession_away IS NOT NULL AND away_share IS NULL)
    OR abs(nullif(home_share + away_share, 0) - 100) > 0.001
