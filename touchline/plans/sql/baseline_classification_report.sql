WITH labels AS ($season_labels),
scored AS (
    SELECT t.league, t.target, coalesce(p.target, 1) AS prediction
    FROM labels AS t
    LEFT JOIN labels AS p ON p.league = t.league AND p.team = t.team AND p.season = '2023/24'
    WHERE t.season = '2024/25'
), classes AS (
    SELECT
        league, class,
        count(*) FILTER (target = class) AS support,
        count(*) FILTER (prediction = class) AS predicted,
        count(*) FILTER (target = prediction) AS hits,
        hits / greatest(predicted, 1) AS precision,
        hits / greatest(support, 1) AS recall,
        2 * hits / (predicted + support) AS f1
    FROM (SELECT *, unnest(list_distinct([target, prediction])) AS class FROM scored)
    GROUP BY league, class
)
SELECT league, class::VARCHAR AS line, precision, recall, f1, support FROM classes
UNION ALL
SELECT league, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY league
UNION ALL
SELECT league, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY league
UNION ALL
SELECT
    league, 'weighted avg', sum(precision * support) / sum(support),
    sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY league
