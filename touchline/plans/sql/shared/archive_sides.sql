SELECT
    *,
    CASE WHEN score > score_against THEN 3 WHEN score = score_against THEN 1 ELSE 0 END AS points,
    count(*) OVER (PARTITION BY league, season, team) AS played
FROM ($team_matches)
