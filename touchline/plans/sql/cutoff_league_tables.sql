SELECT
    league, season, cutoff, team, count(*) AS matches, sum(s.points)::BIGINT AS points,
    row_number() OVER (
        PARTITION BY league, season, cutoff ORDER BY sum(s.points) DESC, team
    )::INTEGER AS rank
FROM ($stored_sides) AS s JOIN ($cutoffs) ON stored_no <= cutoff
GROUP BY league, season, cutoff, team
