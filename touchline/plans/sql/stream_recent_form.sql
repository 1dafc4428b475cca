SELECT
    league, season, team, count(*) AS matches, max(id) AS last_id,
    sum(points) FILTER (stored_no > played - 5)::BIGINT AS form5,
    sum(points) FILTER (stored_no > played - 10)::BIGINT AS form10,
    avg(xg_diff) AS xg_diff_mean
FROM ($stored_sides) GROUP BY league, season, team
