SELECT b.* REPLACE (id + coalesce(last_id, 0) AS id), true AS appended
FROM ($join_results_stats) AS b LEFT JOIN ($last_ids) USING (league, season)
UNION ALL BY NAME
SELECT *, false AS appended FROM match_stats
