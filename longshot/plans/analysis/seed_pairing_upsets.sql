-- uses: clean_games
SELECT least(w_seed, l_seed) AS fav_seed, greatest(w_seed, l_seed) AS dog_seed,
    count(*) AS n_games, sum(upset)::BIGINT AS n_upsets, avg(upset) AS upset_rate,
    avg(sign(w_seed - l_seed) * (w_score - l_score)) AS mean_dog_margin
FROM clean_games
WHERE seed_diff > 1
GROUP BY ALL
