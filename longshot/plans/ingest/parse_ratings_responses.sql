-- uses: fetched_objects
SELECT response_id, item_no, fetched_at, league_id,
    texts['team_name'] AS team_name, integers['season'] AS season, texts['data_through'] AS data_through,
    texts['conf_short'] AS conf_short, texts['coach'] AS coach, texts['event_name'] AS event_name,
    integers['provider_seed'] AS provider_seed, integers['wins'] AS wins, integers['losses'] AS losses,
    numbers['adj_em'] AS adj_em, integers['rank_adj_em'] AS rank_adj_em,
    numbers['pythag'] AS pythag, integers['rank_pythag'] AS rank_pythag,
    numbers['luck'] AS luck, integers['rank_luck'] AS rank_luck,
    numbers['sos'] AS sos, integers['rank_sos'] AS rank_sos,
    numbers['soso'] AS soso, integers['rank_soso'] AS rank_soso,
    numbers['sosd'] AS sosd, integers['rank_sosd'] AS rank_sosd,
    numbers['ncsos'] AS ncsos, integers['rank_ncsos'] AS rank_ncsos,
    numbers['apl_off'] AS apl_off, integers['rank_apl_off'] AS rank_apl_off,
    numbers['apl_def'] AS apl_def, integers['rank_apl_def'] AS rank_apl_def,
    numbers['conf_apl_off'] AS conf_apl_off, integers['rank_conf_apl_off'] AS rank_conf_apl_off,
    numbers['conf_apl_def'] AS conf_apl_def, integers['rank_conf_apl_def'] AS rank_conf_apl_def,
    numbers['oe'] AS oe, integers['rank_oe'] AS rank_oe,
    numbers['de'] AS de, integers['rank_de'] AS rank_de,
    numbers['tempo'] AS tempo, integers['rank_tempo'] AS rank_tempo,
    numbers['adj_oe'] AS adj_oe, integers['rank_adj_oe'] AS rank_adj_oe,
    numbers['adj_de'] AS adj_de, integers['rank_adj_de'] AS rank_adj_de,
    numbers['adj_tempo'] AS adj_tempo, integers['rank_adj_tempo'] AS rank_adj_tempo,
    request_year
FROM fetched_objects
WHERE endpoint = 'ratings'
