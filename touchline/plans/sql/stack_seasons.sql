SELECT
    league,
    row_number() OVER (PARTITION BY league ORDER BY season DESC, source DESC, id) AS seq,
    season, source, id, home_team, away_team, home_score, away_score,
    if(isnan(xg_home), NULL, xg_home) AS xg_home,
    if(isnan(xg_away), NULL, xg_away) AS xg_away,
    possession_home, possession_away,
    total_shots_home, total_shots_away,
    shots_on_target_home, shots_on_target_away,
    big_chances_home, big_chances_away,
    corners_home, corners_away,
    yellow_cards_home, yellow_cards_away
FROM (
    SELECT *, 'match_stats' AS source FROM match_stats
    UNION ALL BY NAME
    SELECT *, row_id AS id, 'legacy_matches' AS source FROM ($harmonize_columns)
)
