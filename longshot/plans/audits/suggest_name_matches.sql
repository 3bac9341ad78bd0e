-- uses: unmatched_names
WITH forms AS (
    SELECT *, translate(trim(team_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS form
    FROM (SELECT team_name, false AS is_candidate FROM unmatched_names
        UNION SELECT team_name, true FROM raw_four_factors)
),
trigrams AS (
    SELECT team_name, is_candidate, len(grams) AS size, unnest(grams) AS gram
    FROM (SELECT *, list_distinct([substring(form, i, 3) FOR i IN range(1, length(form) - 1)]) AS grams FROM forms)
),
pairs AS (
    SELECT n.team_name, c.team_name AS candidate, count(*) / (n.size + c.size - count(*)) AS similarity
    FROM trigrams AS n JOIN trigrams AS c USING (gram)
    WHERE c.is_candidate AND NOT n.is_candidate
    GROUP BY n.team_name, c.team_name, n.size, c.size
)
SELECT team_name, row_number() OVER (PARTITION BY team_name ORDER BY similarity DESC, candidate) AS match_rank,
    candidate, similarity
FROM pairs
WHERE similarity >= 0.5
QUALIFY match_rank <= 3
