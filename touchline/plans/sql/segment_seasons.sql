SELECT league, block, season, count(*) AS matches, min(seq) AS first_seq, max(seq) AS last_seq
FROM ($archive_blocks) GROUP BY league, block, season
