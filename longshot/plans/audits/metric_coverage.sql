WITH cells AS (
    SELECT 'raw_ratings' AS table_name, season, column_name, v
    FROM (SELECT DISTINCT * FROM raw_ratings) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS('^rank_')))
    UNION ALL
    SELECT 'raw_four_factors', season, column_name, v
    FROM (SELECT DISTINCT * FROM raw_four_factors) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS('^rank_')))
    UNION ALL
    SELECT 'raw_height', season, column_name, v
    FROM (SELECT DISTINCT * FROM raw_height) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS('^rank_')))
)
SELECT table_name, column_name, season, count(*) AS n_teams, count(v) AS n_filled, count(v) / count(*) AS filled_share,
    min(season) FILTER (count(v) > 0) OVER (PARTITION BY table_name, column_name) AS first_filled_season
FROM cells
GROUP BY table_name, column_name, season
