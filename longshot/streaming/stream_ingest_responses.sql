-- uses: assessed_answers
SELECT endpoint, request_year, count(*) AS n_answers, count(*) FILTER (NOT is_usable) AS n_quarantined,
    sum(json_array_length(if(is_usable, body, '[]')))::BIGINT AS n_rows
FROM (SELECT DISTINCT * EXCLUDE (response_id) FROM assessed_answers)
WHERE request_year BETWEEN 2002 AND 2025 AND endpoint IN ('ratings', 'four-factors', 'height', 'pointdist', 'teams')
GROUP BY ALL
