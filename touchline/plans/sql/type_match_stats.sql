WITH typed AS (
    SELECT
        fetch_id, match_id,
        try_cast(regexp_extract(coalesce(xg_home, '0'), $decimal) AS DOUBLE)
            AS xg_home,
        try_cast(regexp_extract(coalesce(xg_away, '0'), $decimal) AS DOUBLE)
            AS xg_away,
        coalesce(possession_home, '0%') AS possession_home,
        coalesce(possession_away, '0%') AS possession_away,
        try_cast(regexp_extract(coalesce(total_shots_home, '0'), $integer) AS INTEGER)
            AS total_shots_home,
        try_cast(regexp_extract(coalesce(total_shots_away, '0'), $integer) AS INTEGER)
            AS total_shots_away,
        try_cast(regexp_extract(coalesce(shots_on_target_home, '0'), $integer) AS INTEGER)
            AS shots_on_target_home,
        try_cast(regexp_extract(coalesce(shots_on_target_away, '0'), $integer) AS INTEGER)
            AS shots_on_target_away,
        try_cast(regexp_extract(coalesce(big_chances_home, '0'), $integer) AS INTEGER)
            AS big_chances_home,
        try_cast(regexp_extract(coalesce(big_chances_away, '0'), $integer) AS INTEGER)
            AS big_chances_away,
        try_cast(regexp_extract(coalesce(corners_home, '0'), $integer) AS INTEGER)
            AS corners_home,
        try_cast(regexp_extract(coalesce(corners_away, '0'), $integer) AS INTEGER)
            AS corners_away,
        try_cast(regexp_extract(coalesce(yellow_cards_home, '0'), $integer) AS INTEGER)
            AS yellow_cards_home,
        try_cast(regexp_extract(coalesce(yellow_cards_away, '0'), $integer) AS INTEGER)
            AS yellow_cards_away,
        (7 - list_count([
            w.xg_home, w.possession_home, w.total_shots_home, w.shots_on_target_home,
            w.big_chances_home, w.corners_home, w.yellow_cards_home
        ]))::INTEGER AS defaulted
    FROM ($wide_fetches) AS w
), judged AS (
    SELECT *, CASE
        WHEN xg_home IS NULL OR xg_away IS NULL THEN 'xg'
        WHEN total_shots_home IS NULL OR total_shots_away IS NULL THEN 'total_shots'
        WHEN shots_on_target_home IS NULL OR shots_on_target_away IS NULL THEN 'shots_on_target'
        WHEN big_chances_home IS NULL OR big_chances_away IS NULL THEN 'big_chances'
        WHEN corners_home IS NULL OR corners_away IS NULL THEN 'corners'
        WHEN yellow_cards_home IS NULL OR yellow_cards_away IS NULL THEN 'yellow_cards'
    END AS reject_reason
    FROM typed
)
SELECT * FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT fetch_id, match_id, defaulted, reject_reason FROM judged WHERE reject_reason IS NOT NULL
