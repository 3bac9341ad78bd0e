-- uses: contests, difference_values
SELECT *, n_failing = 0 AS passed
FROM (
    SELECT 'no_missing_features', count(DISTINCT game_id), count(DISTINCT game_id) FILTER (v IS NULL OR isnan(v))
    FROM difference_values
    UNION ALL
    SELECT 'numeric_features', count(*), count(*) FILTER (kind NOT IN ('BIGINT', 'DOUBLE'))
    FROM (UNPIVOT (SELECT typeof(any_value(COLUMNS('^diff_'))) FROM contests)
        ON COLUMNS(*) INTO NAME feature VALUE kind)
    UNION ALL
    SELECT 'binary_target', count(*), count(*) FILTER ((upset IN (0, 1) AND typeof(upset) = 'BIGINT') IS NOT TRUE)
    FROM contests
) AS checks (check_name, n_checked, n_failing)
