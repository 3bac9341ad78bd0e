-- uses: model_games
SELECT game_id, upset,
    if(
        min(COLUMNS('.*diff.*')) OVER () = max(COLUMNS('.*diff.*')) OVER (),
        0,
        (COLUMNS('.*diff.*') - avg(COLUMNS('.*diff.*')) OVER ()) / stddev_pop(COLUMNS('.*diff.*')) OVER ()
    ) AS 'z_\0'
FROM model_games
