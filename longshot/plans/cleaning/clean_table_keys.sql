-- The season and key of every row of the six clean tables.
-- uses: clean_games, clean_seeds
SELECT 'tournament_games' AS table_name, season, game_id::VARCHAR AS key_value FROM clean_games
UNION ALL SELECT 'tournament_seeds', season, team_season FROM clean_seeds
UNION ALL SELECT 'ratings', season, team_name || '_' || season FROM raw_ratings
UNION ALL SELECT 'four_factors', season, team_name || '_' || season FROM raw_four_factors
UNION ALL SELECT 'height', season, team_name || '_' || season FROM raw_height
UNION ALL SELECT 'teams', season, team_name || '_' || season FROM raw_teams
