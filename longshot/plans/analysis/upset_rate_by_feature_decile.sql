-- uses: reframed_values
SELECT feature, decile, min(v) AS min_value, max(v) AS max_value,
    count(*) AS n_games, sum(upset)::BIGINT AS n_upsets, avg(upset) AS upset_rate
FROM (
    SELECT *,
        10 * (rank() OVER (PARTITION BY feature ORDER BY v) - 1) // count(*) OVER (PARTITION BY feature) + 1 AS decile
    FROM reframed_values
    WHERE is_underdog AND v IS NOT NULL
)
GROUP BY ALL
