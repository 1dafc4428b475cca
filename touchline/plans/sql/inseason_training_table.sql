WITH form AS (
    SELECT
        league, season, team, cutoff,
        sum(points) FILTER (match_no > least(cutoff, played) - 5)::BIGINT AS form5,
        sum(points) FILTER (match_no > least(cutoff, played) - 10)::BIGINT AS form10,
        avg(xg - xg_against) AS xg_diff_mean
    FROM ($archive_sides) JOIN ($cutoffs) ON match_no <= cutoff
    GROUP BY league, season, team, cutoff
)
SELECT * FROM form JOIN ($preseason_training_table) USING (league, season, team)
