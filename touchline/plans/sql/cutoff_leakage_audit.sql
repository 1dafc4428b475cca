SELECT
    league, season, cutoff, count(*) AS used,
    count(*) FILTER (stored_no > cutoff) AS leaked,
    coalesce(sum(points) FILTER (stored_no > cutoff), 0)::BIGINT AS leaked_points,
    count(DISTINCT team) FILTER (stored_no > cutoff) AS teams_affected
FROM ($stored_sides) JOIN ($cutoffs) ON match_no <= cutoff
GROUP BY league, season, cutoff
