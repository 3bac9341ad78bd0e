-- uses: result_upsets
WITH chances AS (
    SELECT *, avg(upset) OVER (PARTITION BY least(w_seed, l_seed), greatest(w_seed, l_seed)) AS chance
    FROM result_upsets
    WHERE seed_diff > 1
)
SELECT league_id, season, count(*) AS n_games, sum(upset)::BIGINT AS n_upsets, sum(chance) AS expected_upsets,
    (n_upsets - expected_upsets) / nullif(sqrt(sum(chance * (1 - chance))), 0) AS surprise
FROM chances
GROUP BY league_id, season
