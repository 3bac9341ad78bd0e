SELECT team_id, team_name AS listed_name, coalesce(stats_name, team_name) AS team_name
FROM team_list LEFT JOIN name_crosswalk ON results_name = team_name
