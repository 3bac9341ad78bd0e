-- uses: reframed_values
SELECT league_id, upset, feature,
    count(*) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
    quantile_cont(v, 0.25) AS q1, median(v) AS median_value, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM reframed_values
WHERE is_underdog AND v IS NOT NULL
GROUP BY ALL
