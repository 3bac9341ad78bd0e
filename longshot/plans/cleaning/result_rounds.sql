-- uses: results_in_seasons
SELECT row_id, league_id, season, day_num,
    CASE
        WHEN size NOT IN (63, 64, 66, 67) THEN 'Unknown'
        WHEN place <= 0 THEN if(size = 64, 'Play-In', 'First Four')
        WHEN place <= 32 THEN 'R64'
        WHEN place <= 48 THEN 'R32'
        WHEN place <= 56 THEN 'S16'
        WHEN place <= 60 THEN 'E8'
        WHEN place <= 62 THEN 'F4'
        ELSE 'Championship'
    END AS round_name
FROM (
    SELECT *,
        count(*) OVER tournament AS size,
        row_number() OVER (tournament ORDER BY day_num NULLS LAST, row_id) - (size - 63) AS place
    FROM results_in_seasons
    WINDOW tournament AS (PARTITION BY league_id, season)
)
