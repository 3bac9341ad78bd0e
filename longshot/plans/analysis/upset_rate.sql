-- uses: result_upsets
SELECT count(*) AS n_games, count(*) FILTER (upset = 1) AS n_upsets, avg(upset) AS upset_rate FROM result_upsets
