SELECT 'parquet' AS file_format, * FROM raw_teams
UNION ALL
SELECT 'csv', league_id, nullif(team_name, ''), season, provider_team_id, nullif(conf_short, ''), nullif(coach, ''),
    nullif(arena, ''), nullif(arena_city, ''), nullif(arena_state, '')
FROM raw_teams
