SELECT league, season, team_name, fetch_id, fetched_at, rank, matches_played, points
FROM ($standings_numbers)
WHERE team_name IS NOT NULL AND rank IS NOT NULL
    AND matches_played IS NOT NULL AND points IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY league, season, team_name ORDER BY fetch_id DESC, pos DESC
) = 1
