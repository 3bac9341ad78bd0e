-- One row per reframed matchup and model feature, missing ones included.
-- uses: reframe_matchups
SELECT * FROM (SELECT game_id, league_id, season, upset, is_underdog, COLUMNS('diff')::DOUBLE FROM reframe_matchups)
UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS('diff')))
