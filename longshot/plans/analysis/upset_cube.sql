-- uses: clean_games
SELECT league_id, season, round_name, count(*) AS n_games, count(*) FILTER (seed_diff > 1) AS n_underdog_games,
    sum(upset)::BIGINT AS n_upsets, avg(upset) AS upset_rate, avg(upset) FILTER (seed_diff > 1) AS dog_win_rate
FROM clean_games
GROUP BY CUBE (league_id, season, round_name)
HAVING count(*) > 0
