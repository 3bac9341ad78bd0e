-- The underdog games that have all features.
-- uses: underdog_games
SELECT * FROM underdog_games WHERE COLUMNS('diff') IS NOT NULL
