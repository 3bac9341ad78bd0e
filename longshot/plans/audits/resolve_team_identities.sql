WITH RECURSIVE known AS (SELECT DISTINCT team_name, provider_team_id FROM raw_teams),
links (a, b) AS (
    SELECT results_name, stats_name FROM name_crosswalk
    UNION SELECT stats_name, results_name FROM name_crosswalk
    UNION SELECT x.team_name, y.team_name FROM known AS x JOIN known AS y USING (provider_team_id)
),
names AS (SELECT team_name FROM team_list UNION SELECT team_name FROM known UNION SELECT a FROM links),
reach AS (
    SELECT team_name, team_name AS other FROM names WHERE team_name IS NOT NULL
    UNION
    SELECT team_name, b FROM reach JOIN links ON a = other
)
SELECT reach.team_name, min(other) AS identity_name, count(DISTINCT other) AS n_names,
    count(DISTINCT provider_team_id) AS n_provider_ids
FROM reach LEFT JOIN known ON known.team_name = other
GROUP BY reach.team_name
