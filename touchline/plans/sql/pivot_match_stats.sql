SELECT * FROM ($wide_fetches)
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY match_id)
