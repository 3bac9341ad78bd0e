-- uses: clean_table_keys, build_matchups
SELECT table_name, season, count(*) AS n_rows, count(DISTINCT key_value) AS n_keys
FROM (SELECT * FROM clean_table_keys UNION ALL SELECT 'matchups', season, game_id::VARCHAR FROM build_matchups)
GROUP BY ALL
