-- uses: reframed_values
SELECT *, (sum(net_gain) OVER (PARTITION BY feature ORDER BY season))::BIGINT AS total_gain
FROM (
    SELECT feature, season, count(*) AS n_games, count(*) FILTER (picks) AS n_picks,
        count(*) FILTER (picks AND upset = 1) AS n_hits, n_hits / nullif(n_picks, 0) AS hit_rate,
        n_hits - count(*) FILTER (picks AND upset = 0) AS net_gain
    FROM (SELECT *, if(feature = 'diff_win_pct', v > 0, v < 0) AS picks FROM reframed_values)
    WHERE is_underdog AND feature != 'seed_diff'
    GROUP BY feature, season
)
