-- uses: parse_ratings_responses
WITH stored AS (SELECT DISTINCT * FROM raw_ratings),
updates AS (
    SELECT * EXCLUDE (response_id, item_no, fetched_at)
    FROM parse_ratings_responses
    WHERE team_name IS NOT NULL AND season IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY team_name, season ORDER BY fetched_at DESC, response_id DESC, item_no DESC) = 1
),
changes AS (SELECT * FROM updates EXCEPT SELECT * FROM stored)
SELECT *, 'inserted' AS change_kind FROM changes ANTI JOIN stored USING (team_name, season)
UNION ALL
SELECT *, 'updated' FROM changes SEMI JOIN stored USING (team_name, season)
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN changes USING (team_name, season)
