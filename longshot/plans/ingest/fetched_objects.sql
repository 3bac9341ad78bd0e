-- The objects of the fetched seasons, with their values as text and, where they fit, as integers and as numbers.
-- uses: answer_objects
SELECT * EXCLUDE (item),
    map(map_keys(texts), [
        CASE WHEN regexp_full_match(v, '-?(0|[1-9][0-9]*)') THEN try_cast(v AS BIGINT) END
        FOR v IN map_values(texts)
    ]) AS integers,
    map(map_keys(texts), [
        CASE WHEN regexp_full_match(v, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(v AS DOUBLE) END
        FOR v IN map_values(texts)
    ]) AS numbers
FROM (SELECT *, item::MAP(VARCHAR, VARCHAR) AS texts FROM answer_objects WHERE request_year BETWEEN 2002 AND 2025)
