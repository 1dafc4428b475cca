SELECT
    league, l.season AS prior_season, team,
    CASE WHEN regexp_full_match(l.season, '[0-9]{4}/[0-9]{2}')
        THEN printf('%04d/%02d', l.season[:4]::INTEGER + 1, (l.season[:4]::INTEGER + 2) % 100)
    END AS season,
    rank AS prior_rank, 2000 - 25 * (rank - 1) AS elo_start
FROM ($season_labels) AS l
