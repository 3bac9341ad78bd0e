-- uses: parsed_seedings, respelled_teams
SELECT league_id, season, team_id, team_name, seed_num, region, team_name || '_' || season AS team_season
FROM parsed_seedings LEFT JOIN respelled_teams USING (team_id)
WHERE season >= 2002
