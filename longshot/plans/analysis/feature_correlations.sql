-- uses: difference_values
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.v + b.v) AS n_pairs,
    nullif(corr(a.v, b.v), 'NaN'::DOUBLE) AS correlation,
    NOT list_has_any([a.feature, b.feature], ['diff_adj_em', 'diff_pythag', 'diff_apl_off', 'diff_avg_hgt'])
        AS both_curated
FROM difference_values AS a JOIN difference_values AS b USING (game_id)
GROUP BY a.feature, b.feature
