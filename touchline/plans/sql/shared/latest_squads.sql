SELECT * FROM ($normalize_squad_values)
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY league, season)
