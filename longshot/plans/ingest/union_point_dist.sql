-- uses: fetched_objects
WITH objects AS (SELECT * FROM fetched_objects WHERE is_current AND endpoint = 'pointdist'),
fields AS (
    SELECT DISTINCT unnest(map_keys(texts)) AS name FROM objects
    EXCEPT VALUES ('team_name'), ('season'), ('data_through')
)
SELECT response_id, item_no, league_id, request_year, texts['team_name'] AS team_name,
    field_name, numbers[field_name] AS field_value
FROM (SELECT *, unnest((SELECT list(name) FROM fields)) AS field_name FROM objects)
