-- uses: respelled_teams
SELECT results_name, stats_name,
    EXISTS (FROM team_list WHERE team_name = c.results_name) AS is_used,
    EXISTS (FROM raw_four_factors WHERE team_name = c.stats_name) AS target_known,
    results_name = stats_name AS is_identity,
    EXISTS (FROM name_crosswalk AS n WHERE n.results_name = c.stats_name AND n.results_name != n.stats_name)
        AS is_chained,
    (SELECT count(*) FROM respelled_teams WHERE team_name = c.stats_name) AS n_teams_on_target
FROM name_crosswalk AS c
