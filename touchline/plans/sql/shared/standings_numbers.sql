WITH cells AS (
    SELECT DISTINCT
        fetch_id, pos, league, season, fetched_at,
        trim(COLUMNS(* EXCLUDE (fetch_id, pos, league, season, fetched_at)), $blanks)
    FROM standings_rows
)
SELECT
    fetch_id, pos, league, season, fetched_at,
    try_cast(regexp_extract(regexp_replace(rank, '\.\z', ''), $integer) AS INTEGER) AS rank,
    team_name,
    try_cast(regexp_extract(matches_played, $integer) AS INTEGER) AS matches_played,
    try_cast(regexp_extract(wins, $integer) AS INTEGER) AS wins,
    try_cast(regexp_extract(draws, $integer) AS INTEGER) AS draws,
    try_cast(regexp_extract(losses, $integer) AS INTEGER) AS losses,
    try_cast(regexp_extract(split_part(goals, ':', 1), $integer) AS INTEGER) AS goals_for,
    CASE WHEN len(string_split(goals, ':')) = 2
        THEN try_cast(regexp_extract(split_part(goals, ':', 2), $integer) AS INTEGER)
    END AS goals_against,
    try_cast(regexp_extract(goal_difference, $integer) AS INTEGER) AS goal_difference,
    try_cast(regexp_extract(points, $integer) AS INTEGER) AS points
FROM cells
