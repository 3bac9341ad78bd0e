SELECT 'ratings' AS table_name, league_id, team_name || '_' || season AS team_season, conf_short,
    21::BIGINT AS n_columns, [
    rank_adj_em, rank_pythag, rank_luck, rank_sos, rank_soso, rank_sosd, rank_ncsos,
    rank_apl_off, rank_apl_def, rank_conf_apl_off, rank_conf_apl_def
] AS ranks
FROM raw_ratings
UNION ALL
SELECT 'four_factors', league_id, team_name || '_' || season, NULL, 18, list_value(*COLUMNS('^rank_'))
FROM raw_four_factors
UNION ALL
SELECT 'height', league_id, team_name || '_' || season, conf_short, 15, list_value(*COLUMNS('^rank_')) FROM raw_height
UNION ALL
SELECT 'teams', league_id, team_name || '_' || season, conf_short, 6, [] FROM raw_teams
