SELECT
    league, season, team, cutoff, count(*) AS matches,
    sum(points) FILTER (match_no > least(cutoff, played) - 5)::BIGINT AS form5,
    sum(points) FILTER (match_no > least(cutoff, played) - 10)::BIGINT AS form10
FROM ($stored_sides) JOIN ($cutoffs) ON match_no <= cutoff
GROUP BY league, season, team, cutoff
