SELECT
    league, season, team, count(*) AS matches,
    count(*) FILTER (score > score_against) AS wins,
    count(*) FILTER (score = score_against) AS draws,
    count(*) FILTER (score < score_against) AS losses,
    matches - wins - draws - losses AS unscored,
    coalesce(sum(score) FILTER (score_against IS NOT NULL), 0)::BIGINT AS goals_for,
    coalesce(sum(score_against) FILTER (score IS NOT NULL), 0)::BIGINT AS goals_against,
    3 * wins + draws AS points_total,
    coalesce(sum(points) FILTER (is_home = 1), 0)::BIGINT AS home_points
FROM ($stored_sides) GROUP BY league, season, team
