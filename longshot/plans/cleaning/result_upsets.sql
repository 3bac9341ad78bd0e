-- uses: result_seeds
SELECT row_id, league_id, season, w_seed, l_seed,
    abs(w_seed - l_seed) AS seed_diff, coalesce(w_seed > l_seed + 1, false)::BIGINT AS upset
FROM result_seeds
