-- uses: game_sides
SELECT * FROM (
    SELECT game_id, if(won, 'w', 'l') AS side, team_id, team_season,
        EXISTS (FROM raw_ratings AS t WHERE t.team_name = s.team_name AND t.season = s.season) AS in_ratings,
        EXISTS (FROM raw_four_factors AS t WHERE t.team_name = s.team_name AND t.season = s.season) AS in_four_factors,
        EXISTS (FROM raw_height AS t WHERE t.team_name = s.team_name AND t.season = s.season) AS in_height,
        CASE
            WHEN team_season IS NULL THEN 'no_name'
            WHEN team_name NOT IN (
                SELECT team_name FROM raw_ratings
                UNION SELECT team_name FROM raw_four_factors
                UNION SELECT team_name FROM raw_height
            ) THEN 'unknown_name'
            ELSE 'missing_season'
        END AS reason
    FROM game_sides AS s
    WHERE season BETWEEN 2010 AND 2024
)
WHERE NOT (in_ratings AND in_four_factors AND in_height)
