SELECT
    make_timestamp(epoch_us(fetched_at))::DATE AS day, kind, count(*) AS fetches,
    count(*) FILTER (html IS NULL OR html = '') AS failed,
    coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes
FROM (SELECT DISTINCT * FROM raw_pages) GROUP BY day, kind
