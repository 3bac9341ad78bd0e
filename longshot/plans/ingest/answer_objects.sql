-- Every object of every usable answer, and whether the answer is its page's current one.
-- uses: assessed_answers
SELECT * EXCLUDE (body, objects), unnest(objects) AS item, generate_subscripts(objects, 1) - 1 AS item_no
FROM (
    SELECT *,
        json_extract(CASE WHEN is_usable THEN body END, '$[*]') AS objects,
        row_number() OVER (
            PARTITION BY league_id, endpoint, request_year, page_key ORDER BY fetched_at DESC, response_id DESC
        ) = 1 AS is_current
    FROM assessed_answers
    WHERE is_usable
)
