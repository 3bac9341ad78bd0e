SELECT * FROM (
    SELECT 'game_results', count(*), 9::BIGINT, min(season), max(season) FROM game_results
    UNION ALL SELECT 'seedings', count(*), 4::BIGINT, min(season), max(season) FROM seedings
    UNION ALL SELECT 'team_list', count(*), 5::BIGINT, NULL, NULL FROM team_list
    UNION ALL SELECT 'name_crosswalk', count(*), 2::BIGINT, NULL, NULL FROM name_crosswalk
    UNION ALL SELECT 'raw_ratings', count(*), 45::BIGINT, min(season), max(season) FROM raw_ratings
    UNION ALL SELECT 'raw_four_factors', count(*), 34::BIGINT, min(season), max(season) FROM raw_four_factors
    UNION ALL SELECT 'raw_height', count(*), 26::BIGINT, min(season), max(season) FROM raw_height
    UNION ALL SELECT 'raw_teams', count(*), 9::BIGINT, min(season), max(season) FROM raw_teams
    UNION ALL SELECT 'api_responses', count(*), 9::BIGINT, NULL, NULL FROM api_responses
    UNION ALL SELECT 'csv_drops', count(*), 5::BIGINT, NULL, NULL FROM csv_drops
) AS extents (table_name, n_rows, n_columns, first_season, last_season)
