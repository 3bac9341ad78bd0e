-- The critical value of t is Fisher's series around the normal one, which is close from a few degrees of freedom on.
-- uses: reframed_values
WITH moments AS (
    SELECT feature,
        count(v) FILTER (upset = 1) AS n_upset,
        count(v) FILTER (upset = 0) AS n_non_upset,
        avg(v) FILTER (upset = 1) - avg(v) FILTER (upset = 0) AS gap,
        var_samp(v) FILTER (upset = 1) / n_upset AS v1,
        var_samp(v) FILTER (upset = 0) / n_non_upset AS v0
    FROM reframed_values
    WHERE is_underdog
    GROUP BY feature
)
SELECT feature, n_upset, n_non_upset,
    sqrt(nullif(v1 + v0, 0)) AS std_error,
    gap / std_error AS t_stat,
    std_error ** 4 / (v1 ** 2 / (n_upset - 1) + v0 ** 2 / (n_non_upset - 1)) AS dof,
    abs(t_stat) > 1.959964 + 2.372271 / dof + 2.822499 / dof ** 2 + 2.555850 / dof ** 3 + 1.589534 / dof ** 4
        AS is_significant
FROM moments
