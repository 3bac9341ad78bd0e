-- Every landed answer, and whether it is usable.
SELECT *,
    CASE WHEN http_status = 200 AND json_valid(body)
        THEN json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
        ELSE false
    END AS is_usable
FROM api_responses
