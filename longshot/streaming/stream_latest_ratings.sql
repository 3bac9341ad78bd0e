-- uses: parse_ratings_responses
SELECT team_name, season, response_id, fetched_at, wins, losses, adj_em, rank_adj_em, rank_sos, rank_luck,
    count(*) OVER versions AS n_versions
FROM parse_ratings_responses
WHERE team_name IS NOT NULL AND season IS NOT NULL
WINDOW versions AS (PARTITION BY team_name, season)
QUALIFY row_number() OVER (versions ORDER BY fetched_at DESC, response_id DESC, item_no DESC) = 1
