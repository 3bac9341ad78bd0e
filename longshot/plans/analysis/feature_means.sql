-- uses: reframed_values, feature_labels
SELECT feature, feature_pos, feature_label, count(v) AS n_values, avg(v) AS mean_value
FROM feature_labels LEFT JOIN reframed_values USING (feature)
GROUP BY ALL
