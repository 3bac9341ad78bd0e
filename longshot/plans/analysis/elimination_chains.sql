-- Walks down from the unbeaten teams; a team that is never reached hangs on a cycle.
-- uses: game_sides
WITH RECURSIVE exits AS (
    SELECT league_id, season, team_id,
        arg_min(opponent_id, game_id) FILTER (NOT won) AS eliminated_by,
        arg_min(upset, game_id) FILTER (NOT won) AS upset
    FROM game_sides
    GROUP BY ALL
),
reached AS (
    SELECT league_id, season, team_id, team_id AS champion_id, 0::BIGINT AS n_steps, 0::BIGINT AS n_upsets
    FROM exits
    WHERE eliminated_by IS NULL
    UNION ALL
    SELECT e.league_id, e.season, e.team_id, champion_id, n_steps + 1, n_upsets + upset
    FROM reached AS r JOIN exits AS e ON e.league_id = r.league_id AND e.season = r.season AND eliminated_by = r.team_id
)
SELECT * EXCLUDE (upset) FROM exits LEFT JOIN reached USING (league_id, season, team_id)
