WITH playing AS (SELECT league, season, team AS name FROM ($stored_sides)),
valued AS (SELECT league, season, team AS name FROM ($renamed_squads))
SELECT *, 'matches' AS only_in FROM (FROM playing EXCEPT FROM valued)
UNION ALL
SELECT *, 'squads' FROM (FROM valued EXCEPT FROM playing)
