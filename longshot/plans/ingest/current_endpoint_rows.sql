-- uses: parse_ratings_responses, answer_objects
SELECT * EXCLUDE (response_id, item_no, fetched_at)
FROM parse_ratings_responses
WHERE response_id IN (SELECT response_id FROM answer_objects WHERE is_current)
