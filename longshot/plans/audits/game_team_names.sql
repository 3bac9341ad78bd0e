-- uses: game_sides
SELECT team_name, count(*) AS n_uses FROM game_sides WHERE team_name IS NOT NULL GROUP BY team_name
