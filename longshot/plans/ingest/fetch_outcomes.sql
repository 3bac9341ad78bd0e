-- uses: assessed_answers
SELECT league_id, endpoint, request_year, page_key,
    count(*) AS n_responses,
    count(*) FILTER (is_usable) AS n_usable,
    last(response_id ORDER BY fetched_at, response_id) FILTER (is_usable) AS current_response_id,
    json_array_length(last(body ORDER BY fetched_at, response_id) FILTER (is_usable))::BIGINT AS n_objects,
    CASE
        WHEN last(is_usable ORDER BY fetched_at, response_id) THEN 'fresh'
        WHEN bool_or(is_usable) THEN 'stale'
        WHEN last(http_status ORDER BY fetched_at, response_id) != 200 THEN 'refused'
        ELSE 'failed'
    END AS outcome
FROM assessed_answers
GROUP BY league_id, endpoint, request_year, page_key
