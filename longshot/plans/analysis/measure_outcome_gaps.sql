-- uses: underdog_games
WITH measured AS (
    SELECT league_id, season, team_name, measure, v FROM raw_ratings UNPIVOT (v FOR measure IN (luck, sos))
    UNION
    SELECT league_id, season, team_name, measure, v
    FROM raw_four_factors
    UNPIVOT (v FOR measure IN (efg_pct, to_pct, or_pct, ft_rate, defg_pct, adj_oe, adj_de, adj_tempo))
    UNION
    SELECT league_id, season, team_name, measure, v
    FROM raw_height UNPIVOT (v FOR measure IN (experience, hgt_eff, bench, continuity))
),
scores AS (
    SELECT *, if(min(v) OVER peers = max(v) OVER peers, 0, (v - avg(v) OVER peers) / stddev_pop(v) OVER peers) AS score
    FROM measured
    WHERE isfinite(v)
    WINDOW peers AS (PARTITION BY league_id, season, measure)
),
roles AS (
    SELECT game_id, upset, season, unnest([dog_team, fav_team]) AS team_name, unnest([1, -1]) AS direction
    FROM underdog_games
),
gaps AS (
    SELECT measure, upset, sum(direction * score) AS gap
    FROM roles JOIN scores USING (team_name, season)
    GROUP BY game_id, measure, upset
    HAVING count(*) = 2
)
SELECT measure, count(*) AS n_games, avg(gap) FILTER (upset = 1) AS upset_mean,
    avg(gap) FILTER (upset = 0) AS non_upset_mean, upset_mean - non_upset_mean AS mean_diff
FROM gaps
GROUP BY measure
