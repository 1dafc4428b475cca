WITH lists AS (
    SELECT league, season, fetch_id, count(DISTINCT pos) AS listed
    FROM result_rows SEMI JOIN ($latest_lists) USING (league, season, fetch_id)
    GROUP BY league, season, fetch_id
)
SELECT
    league, season, fetch_id, listed, count(id) AS loaded, listed - loaded AS rejected,
    coalesce(max(id), 0) AS last_id,
    coalesce(sum(home_score::BIGINT + away_score), 0)::BIGINT AS goals
FROM lists LEFT JOIN ($join_results_stats) USING (league, season)
GROUP BY league, season, fetch_id, listed
