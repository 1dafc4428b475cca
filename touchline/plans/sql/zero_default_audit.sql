WITH pairs AS (
    SELECT
        league, season,
        unnest([
            'xg', 'possession', 'total_shots', 'shots_on_target', 'big_chances', 'corners',
            'yellow_cards'
        ]) AS statistic,
        unnest([
            if(isnan(xg_home), NULL, xg_home),
            try_cast(regexp_extract(rtrim(trim(possession_home, $blanks), '%'), $decimal)
                AS DOUBLE),
            total_shots_home, shots_on_target_home, big_chances_home, corners_home,
            yellow_cards_home
        ]) AS home,
        unnest([
            if(isnan(xg_away), NULL, xg_away),
            try_cast(regexp_extract(rtrim(trim(possession_away, $blanks), '%'), $decimal)
                AS DOUBLE),
            total_shots_away, shots_on_target_away, big_chances_away, corners_away,
            yellow_cards_away
        ]) AS away
    FROM match_stats
)
SELECT
    league, season, statistic, count(home + away) AS matches,
    count(*) FILTER (home = 0 AND away = 0) AS zero_pairs,
    avg(home + away) AS mean_stored,
    avg(home + away) FILTER (home <> 0 OR away <> 0) AS mean_without_zeros
FROM pairs GROUP BY league, season, statistic
