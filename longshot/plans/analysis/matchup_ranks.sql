-- uses: clean_games
WITH profiles AS (
    SELECT team_name || '_' || season AS team_season,
        rank_adj_em, rank_luck, rank_sos, rank_pythag, rank_apl_off,
        rank_efg_pct, rank_to_pct, rank_or_pct, rank_ft_rate, rank_defg_pct,
        f.rank_adj_oe, f.rank_adj_de, f.rank_adj_tempo,
        rank_avg_hgt, rank_experience, rank_hgt_eff, rank_bench, rank_continuity
    FROM (SELECT DISTINCT * FROM raw_ratings)
    JOIN (SELECT DISTINCT * FROM raw_four_factors) AS f USING (team_name, season)
    JOIN (SELECT DISTINCT * FROM raw_height) USING (team_name, season)
)
SELECT *
FROM (SELECT game_id, w_team_season, l_team_season FROM clean_games WHERE season BETWEEN 2010 AND 2024)
JOIN (SELECT COLUMNS('(.*)') AS 'w_\1' FROM profiles) USING (w_team_season)
JOIN (SELECT COLUMNS('(.*)') AS 'l_\1' FROM profiles) USING (l_team_season)
