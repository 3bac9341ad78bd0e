SELECT *, min(received_at) OVER game AS first_received_at, count(*) OVER game AS n_versions,
    count(DISTINCT w_team_id) OVER game > 1 AS was_overturned
FROM game_results
WINDOW game AS (PARTITION BY league_id, season, least(w_team_id, l_team_id), greatest(w_team_id, l_team_id))
QUALIFY row_number() OVER (game ORDER BY received_at DESC, row_id DESC) = 1
