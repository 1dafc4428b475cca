SELECT * FROM ($type_standings) WHERE reject_reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY league, season, team_name ORDER BY fetch_id DESC, pos DESC
) = 1
