-- uses: game_sides
WITH appearances AS (
    SELECT team_name, season, count(DISTINCT opponent_id) FILTER (won) AS beaten,
        avg(beaten) OVER (PARTITION BY seed_num) AS usual
    FROM game_sides
    WHERE seed_num IS NOT NULL
    GROUP BY league_id, season, team_id, team_name, seed_num
)
SELECT coach, count(*) AS n_appearances, sum(beaten)::BIGINT AS n_wins, sum(usual) AS expected_wins,
    n_wins / nullif(expected_wins, 0) AS win_ratio
FROM appearances JOIN (SELECT DISTINCT team_name, season, coach FROM raw_ratings) USING (team_name, season)
WHERE coach IS NOT NULL
GROUP BY coach
