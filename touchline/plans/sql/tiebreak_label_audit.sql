SELECT
    league, season, team, points_total, rank, target,
    row_number() OVER (
        PARTITION BY league, season
        ORDER BY points_total DESC, goals_for - goals_against DESC, goals_for DESC, team
    )::INTEGER AS sporting_rank,
    CASE WHEN sporting_rank <= 5 THEN 0 WHEN sporting_rank >= 18 THEN 2 ELSE 1 END
        AS sporting_target
FROM ($league_table) JOIN ($season_labels) USING (league, season, team, points_total)
QUALIFY target <> sporting_target
