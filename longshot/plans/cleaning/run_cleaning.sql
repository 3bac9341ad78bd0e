-- uses: clean_table_keys, unmatched_names
WITH widths (table_name, n_columns) AS (
    VALUES ('tournament_games', 16), ('tournament_seeds', 7), ('ratings', 21), ('four_factors', 18),
        ('height', 15), ('teams', 6), ('team_name_mapping', 2)
),
table_rows AS (
    SELECT table_name, season FROM clean_table_keys
    UNION ALL
    SELECT 'team_name_mapping', NULL FROM name_crosswalk
)
SELECT w.table_name, count(r.table_name) AS n_rows, n_columns::BIGINT AS n_columns,
    min(season) AS first_season, max(season) AS last_season,
    CASE WHEN starts_with(w.table_name, 'tournament')
        THEN (SELECT count(*) FROM unmatched_names AS u WHERE u.table_name = w.table_name)
    END AS n_unmatched
FROM widths AS w LEFT JOIN table_rows AS r ON r.table_name = w.table_name
GROUP BY w.table_name, n_columns
