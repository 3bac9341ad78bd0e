-- uses: difference_values
WITH ranges AS (
    SELECT feature, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM difference_values
    WHERE v IS NOT NULL
    GROUP BY feature
),
bins AS (
    SELECT feature, bin_no, lo + bin_no * ((hi - lo) / 20) AS bin_low,
        if(bin_no = 19, hi, lo + (bin_no + 1) * ((hi - lo) / 20)) AS bin_high
    FROM (SELECT *, unnest(range(20)) AS bin_no FROM ranges)
)
SELECT bins.*, count(*) FILTER (v >= bin_low AND (v < bin_high OR bin_no = 19)) AS n_games
FROM bins JOIN difference_values USING (feature)
GROUP BY ALL
