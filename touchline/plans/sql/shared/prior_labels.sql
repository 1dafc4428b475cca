SELECT league, later AS season, team, rank AS prior_rank, target AS prior_target
FROM ($archive_labels) JOIN ($season_pairs) ON season = earlier
