-- uses: build_matchups
SELECT * FROM build_matchups ORDER BY game_id LIMIT 5
