SELECT *,
    CASE WHEN regexp_full_match(seed_code[2:3], '[0-9]+') THEN try_cast(seed_code[2:3] AS BIGINT) END AS seed_num,
    nullif(seed_code[1], '') AS region
FROM seedings
