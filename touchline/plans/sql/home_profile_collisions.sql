SELECT
    league, team_name_home, points_home, count(DISTINCT block) AS seasons, count(*) AS matches,
    min(rank_home) AS best_rank, max(rank_home) AS worst_rank
FROM ($archive_blocks) SEMI JOIN ($drop_incomplete_matches) USING (seq)
WHERE team_name_home IS NOT NULL
GROUP BY league, team_name_home, points_home
HAVING seasons >= 2
