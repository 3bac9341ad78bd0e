-- uses: results_in_seasons
SELECT row_id, r.league_id, season, w_team_id, w.team_name AS w_team_name, l_team_id, l.team_name AS l_team_name
FROM results_in_seasons AS r
LEFT JOIN team_list AS w ON w.team_id = w_team_id
LEFT JOIN team_list AS l ON l.team_id = l_team_id
