-- uses: difference_values
SELECT feature, count(*) AS n_games, count(*) FILTER (v IS NULL OR isnan(v)) AS n_missing,
    n_missing / n_games AS missing_share
FROM difference_values
GROUP BY feature
