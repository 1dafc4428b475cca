WITH cells AS (
    SELECT
        league, season,
        unnest(['market_value_avg', 'market_value_total']) AS cell,
        unnest([market_value_avg, market_value_total]) AS text
    FROM (
        SELECT DISTINCT * FROM squad_value_rows
        QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY league, season)
    )
    SEMI JOIN (FROM ($normalize_squad_values) WHERE reject_reason IS NULL) USING (fetch_id, pos)
), amounts AS (
    SELECT
        *,
        CASE WHEN contains(text, 'mld') THEN 'mld' WHEN contains(text, 'mln') THEN 'mln'
            WHEN contains(text, 'tys.') THEN 'tys.' ELSE ''
        END AS unit,
        try_cast(regexp_extract(
            trim(translate(replace(text, unit, ''), ',€', '.'), $blanks), $decimal
        ) AS DOUBLE) AS amount
    FROM cells
)
SELECT
    league, season, cell,
    count(*) AS squads,
    count(*) FILTER (unit = 'tys.' AND amount > 0) AS zeroed,
    coalesce(sum(amount / 1000) FILTER (unit = 'tys.' AND amount > 0), 0) AS lost_mil_eur
FROM amounts GROUP BY league, season, cell
