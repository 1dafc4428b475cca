SELECT * EXCLUDE (fetch_id, defaulted)
FROM (
    SELECT * FROM ($type_match_stats)
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY match_id)
)
SEMI JOIN (SELECT * FROM stat_lines WHERE label IS NOT NULL) USING (match_id, fetch_id)
