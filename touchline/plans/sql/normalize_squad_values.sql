WITH typed AS (
    SELECT DISTINCT
        fetch_id, pos, league, season, coalesce(trim(team, $blanks), 'UNKNOWN') AS team,
        try_cast(regexp_extract(replace(trim(avg_age, $blanks), ',', '.'), $decimal) AS DOUBLE)
            AS avg_age,
        CASE
            WHEN contains(market_value_avg, 'mld') THEN 1000 * try_cast(regexp_extract(
                trim(translate(replace(market_value_avg, 'mld', ''), ',€', '.'), $blanks),
                $decimal) AS DOUBLE)
            WHEN contains(market_value_avg, 'mln') THEN try_cast(regexp_extract(
                trim(translate(replace(market_value_avg, 'mln', ''), ',€', '.'), $blanks),
                $decimal) AS DOUBLE)
            WHEN market_value_avg IS NOT NULL THEN 0
        END AS market_value_avg_mil_eur,
        CASE
            WHEN contains(market_value_total, 'mld') THEN 1000 * try_cast(regexp_extract(
                trim(translate(replace(market_value_total, 'mld', ''), ',€', '.'), $blanks),
                $decimal) AS DOUBLE)
            WHEN contains(market_value_total, 'mln') THEN try_cast(regexp_extract(
                trim(translate(replace(market_value_total, 'mln', ''), ',€', '.'), $blanks),
                $decimal) AS DOUBLE)
            WHEN market_value_total IS NOT NULL THEN 0
        END AS market_value_total_mil_eur
    FROM squad_value_rows
), judged AS (
    SELECT *, CASE
        WHEN avg_age IS NULL THEN 'avg_age'
        WHEN market_value_avg_mil_eur IS NULL THEN 'market_value_avg'
        WHEN market_value_total_mil_eur IS NULL THEN 'market_value_total'
    END AS reject_reason
    FROM typed
)
SELECT * FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT fetch_id, pos, league, season, team, reject_reason
FROM judged WHERE reject_reason IS NOT NULL
