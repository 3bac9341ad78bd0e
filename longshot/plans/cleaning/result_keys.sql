-- uses: results_in_seasons, respelled_teams
SELECT row_id, league_id, season,
    w.team_name || '_' || season AS w_team_season, l.team_name || '_' || season AS l_team_season
FROM results_in_seasons
LEFT JOIN respelled_teams AS w ON w.team_id = w_team_id
LEFT JOIN respelled_teams AS l ON l.team_id = l_team_id
