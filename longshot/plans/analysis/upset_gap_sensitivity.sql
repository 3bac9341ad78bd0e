-- uses: result_upsets
SELECT *, n_upsets / nullif(n_eligible, 0) AS dog_win_rate,
    n_upsets / (SELECT nullif(count(*), 0) FROM result_upsets) AS upset_rate
FROM (
    SELECT min_gap,
        (SELECT count(*) FROM result_upsets WHERE seed_diff >= min_gap) AS n_eligible,
        (SELECT count(*) FROM result_upsets WHERE seed_diff >= min_gap AND w_seed > l_seed) AS n_upsets
    FROM range(1, 16) AS gaps (min_gap)
)
