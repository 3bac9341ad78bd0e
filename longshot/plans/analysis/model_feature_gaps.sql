-- uses: reframed_values, feature_labels
SELECT feature, count(*) AS n_games, count(*) - count(v) AS n_missing, n_missing / n_games AS missing_share,
    feature_pos, feature_label
FROM reframed_values JOIN feature_labels USING (feature)
WHERE is_underdog
GROUP BY feature, feature_pos, feature_label
