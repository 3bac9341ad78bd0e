-- uses: fetched_objects, upsert_ratings, upsert_team_list, merge_result_corrections, parsed_seedings
WITH refetched AS (
    SELECT endpoint, texts['team_name'] AS team_name, integers['season'] AS season, integers
    FROM fetched_objects
    QUALIFY row_number() OVER (
        PARTITION BY endpoint, team_name, season ORDER BY fetched_at DESC, response_id DESC, item_no DESC
    ) = 1
),
offence AS (
    SELECT team_name, season, integers['rank_adj_oe'] AS rank_adj_oe FROM refetched WHERE endpoint = 'four-factors'
    UNION
    SELECT team_name, season, rank_adj_oe
    FROM raw_four_factors ANTI JOIN (FROM refetched WHERE endpoint = 'four-factors') USING (team_name, season)
),
benches AS (
    SELECT team_name, season, integers['rank_bench'] AS rank_bench FROM refetched WHERE endpoint = 'height'
    UNION
    SELECT team_name, season, rank_bench
    FROM raw_height ANTI JOIN (FROM refetched WHERE endpoint = 'height') USING (team_name, season)
),
entrants AS (
    SELECT DISTINCT team_id, season, seed_num, rank_sos, offence.rank_adj_oe, rank_bench
    FROM parsed_seedings
    JOIN (
        SELECT team_id, coalesce(stats_name, team_name) AS team_name
        FROM upsert_team_list LEFT JOIN name_crosswalk ON results_name = team_name
    ) USING (team_id)
    JOIN upsert_ratings USING (team_name, season)
    JOIN offence USING (team_name, season)
    JOIN benches USING (team_name, season)
),
roles AS (
    SELECT league_id, season, w_team_id AS dog_id, l_team_id AS fav_id, 1 AS upset FROM merge_result_corrections
    UNION ALL
    SELECT league_id, season, l_team_id, w_team_id, 0 FROM merge_result_corrections
)
SELECT league_id, roles.season, count(*) AS n_games, sum(upset)::BIGINT AS n_upsets, avg(upset) AS upset_rate,
    avg(dog.rank_sos - fav.rank_sos) AS mean_diff_sos,
    avg(dog.rank_adj_oe - fav.rank_adj_oe) AS mean_diff_adj_oe,
    avg(dog.rank_bench - fav.rank_bench) AS mean_diff_bench
FROM roles
JOIN entrants AS dog ON dog.team_id = dog_id AND dog.season = roles.season
JOIN entrants AS fav ON fav.team_id = fav_id AND fav.season = roles.season
WHERE roles.season BETWEEN 2010 AND 2024 AND dog.seed_num - fav.seed_num > 1
GROUP BY ALL
