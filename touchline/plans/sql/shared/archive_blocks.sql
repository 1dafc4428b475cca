SELECT *, CASE block
    WHEN 0 THEN '2024/25' WHEN 1 THEN '2023/24' WHEN 2 THEN '2022/23' WHEN 3 THEN '2021/22'
END AS season
FROM (
    SELECT
        *, (count(*) FILTER (id = 1) OVER (PARTITION BY league ORDER BY seq) - 1)::INTEGER AS block
    FROM merged_matches
)
