SELECT
    league, season, id, is_home, team, opponent, stored_no::INTEGER AS match_no, points,
    sum(points) OVER (so_far ROWS UNBOUNDED PRECEDING)::BIGINT AS running_points,
    sum(points) OVER (so_far ROWS 4 PRECEDING)::BIGINT AS form5
FROM ($stored_sides)
WINDOW so_far AS (PARTITION BY league, season, team ORDER BY stored_no)
