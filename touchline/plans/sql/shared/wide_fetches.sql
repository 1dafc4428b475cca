WITH last_lines AS (
    SELECT * FROM ($filter_stat_labels)
    QUALIFY pos = max(pos) OVER (PARTITION BY fetch_id, match_id, statistic)
)
SELECT
    match_id, fetch_id,
    max(home_value) FILTER (statistic = 'xg') AS xg_home,
    max(away_value) FILTER (statistic = 'xg') AS xg_away,
    max(home_value) FILTER (statistic = 'possession') AS possession_home,
    max(away_value) FILTER (statistic = 'possession') AS possession_away,
    max(home_value) FILTER (statistic = 'total_shots') AS total_shots_home,
    max(away_value) FILTER (statistic = 'total_shots') AS total_shots_away,
    max(home_value) FILTER (statistic = 'shots_on_target') AS shots_on_target_home,
    max(away_value) FILTER (statistic = 'shots_on_target') AS shots_on_target_away,
    max(home_value) FILTER (statistic = 'big_chances') AS big_chances_home,
    max(away_value) FILTER (statistic = 'big_chances') AS big_chances_away,
    max(home_value) FILTER (statistic = 'corners') AS corners_home,
    max(away_value) FILTER (statistic = 'corners') AS corners_away,
    max(home_value) FILTER (statistic = 'yellow_cards') AS yellow_cards_home,
    max(away_value) FILTER (statistic = 'yellow_cards') AS yellow_cards_away
FROM (SELECT DISTINCT match_id, fetch_id FROM stat_lines)
LEFT JOIN last_lines USING (match_id, fetch_id)
GROUP BY match_id, fetch_id
