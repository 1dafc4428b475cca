WITH early AS (
    SELECT
        league, season, team, cutoff,
        row_number() OVER (PARTITION BY league, cutoff ORDER BY sum(points) DESC, team) AS place
    FROM ($archive_sides) JOIN ($cutoffs) ON match_no <= cutoff
    WHERE season = '2024/25'
    GROUP BY league, season, team, cutoff
), scored AS (
    SELECT
        cutoff, target, CASE WHEN place <= 5 THEN 0 WHEN place >= 18 THEN 2 ELSE 1 END AS prediction
    FROM early JOIN ($archive_labels) USING (league, season, team)
), classes AS (
    SELECT
        cutoff,
        count(*) FILTER (target = class) AS support,
        count(*) FILTER (target = prediction) AS hits,
        2 * hits / (support + count(*) FILTER (prediction = class)) AS f1
    FROM (SELECT *, unnest(list_distinct([target, prediction])) AS class FROM scored)
    GROUP BY cutoff, class
)
SELECT
    cutoff, coalesce(sum(support), 0)::BIGINT AS teams,
    coalesce(sum(hits) / teams, 0) AS accuracy,
    coalesce(sum(f1 * support) / teams, 0) AS weighted_f1
FROM ($cutoffs) LEFT JOIN classes USING (cutoff) GROUP BY cutoff
