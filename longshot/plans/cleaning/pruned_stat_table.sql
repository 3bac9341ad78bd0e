SELECT league_id, team_name, season, conf_short, coach, event_name, provider_seed, wins, losses,
    rank_adj_em, rank_pythag, rank_luck, rank_sos, rank_soso, rank_sosd, rank_ncsos,
    rank_apl_off, rank_apl_def, rank_conf_apl_off, rank_conf_apl_def
FROM raw_ratings
