-- uses: assessed_answers
SELECT endpoint, date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS n_responses,
    count(*) FILTER (http_status IS NULL) AS n_timeouts,
    count(*) FILTER (http_status != 200) AS n_refused,
    count(*) FILTER (http_status = 200 AND NOT is_usable) AS n_broken,
    count(*) FILTER (is_usable) AS n_usable,
    count(*) FILTER (attempt > 1) AS n_retries
FROM assessed_answers
GROUP BY ALL
