SELECT league, season, max(fetch_id) AS fetch_id FROM result_rows GROUP BY league, season
