SELECT s.* REPLACE (coalesce(
    (SELECT min(a.team) FROM team_aliases AS a WHERE a.league = s.league AND a.spelling = s.team),
    s.team
) AS team)
FROM ($latest_squads) AS s
