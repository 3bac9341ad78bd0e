-- One row per analysed matchup and winner-minus-loser difference, missing ones included.
-- uses: contests
SELECT * FROM (SELECT game_id, upset, COLUMNS('^diff_')::DOUBLE FROM contests)
UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS('^diff_')))
