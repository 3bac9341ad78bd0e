-- uses: results_in_seasons, parsed_seedings
SELECT row_id, league_id, season,
    w_team_id,
    (SELECT min(seed_num) FROM parsed_seedings AS s WHERE s.season = r.season AND team_id = w_team_id) AS w_seed,
    l_team_id,
    (SELECT min(seed_num) FROM parsed_seedings AS s WHERE s.season = r.season AND team_id = l_team_id) AS l_seed
FROM results_in_seasons AS r
