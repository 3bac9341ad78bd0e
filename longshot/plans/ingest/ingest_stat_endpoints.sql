-- uses: fetched_objects
SELECT
    CASE endpoint WHEN 'four-factors' THEN 'four_factors' WHEN 'pointdist' THEN 'point_dist' ELSE endpoint END
        AS table_name,
    league_id, request_year, count(*) AS n_rows, count(DISTINCT texts['team_name']) AS n_teams
FROM fetched_objects
WHERE is_current AND endpoint IN ('ratings', 'four-factors', 'height', 'pointdist')
GROUP BY ALL
