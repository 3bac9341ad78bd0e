WITH RECURSIVE changes AS (SELECT * FROM name_crosswalk WHERE results_name != stats_name),
walks AS (
    SELECT results_name AS origin, results_name AS reached, [results_name] AS path FROM name_crosswalk
    UNION ALL
    SELECT origin, stats_name, list_append(path, stats_name)
    FROM walks JOIN changes ON results_name = reached
    WHERE NOT list_contains(path, stats_name)
)
SELECT results_name, reached AS final_name, len(path) - 1 AS n_hops, reached IS NULL AS never_ends
FROM name_crosswalk
LEFT JOIN (SELECT * FROM walks WHERE reached NOT IN (SELECT results_name FROM changes)) ON origin = results_name
