-- uses: reframed_values
SELECT feature,
    avg(v) FILTER (upset = 1) AS upset_mean,
    median(v) FILTER (upset = 1) AS upset_median,
    stddev_samp(v) FILTER (upset = 1) AS upset_std,
    avg(v) FILTER (upset = 0) AS non_upset_mean,
    median(v) FILTER (upset = 0) AS non_upset_median,
    stddev_samp(v) FILTER (upset = 0) AS non_upset_std,
    upset_mean - non_upset_mean AS mean_diff,
    feature NOT IN ('diff_win_pct', 'seed_diff') AS on_rank_scale
FROM reframed_values
WHERE is_underdog
GROUP BY feature
