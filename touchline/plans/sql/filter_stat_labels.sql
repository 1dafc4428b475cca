SELECT DISTINCT
    fetch_id, pos, match_id, statistic,
    trim(home_value, $blanks) AS home_value,
    trim(away_value, $blanks) AS away_value
FROM stat_lines JOIN ($wanted_labels) ON trim(label, $blanks) = wanted_label
WHERE home_value IS NOT NULL AND away_value IS NOT NULL
