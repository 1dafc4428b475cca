SELECT league, season, team, cutoff, count(xg_diff) AS matches_used, avg(xg_diff) AS xg_diff_mean
FROM ($stored_sides) JOIN ($cutoffs) ON match_no <= cutoff
GROUP BY league, season, team, cutoff
