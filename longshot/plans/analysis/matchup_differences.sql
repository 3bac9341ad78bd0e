-- uses: matchup_ranks
SELECT game_id,
    w_rank_adj_em - l_rank_adj_em AS diff_adj_em,
    w_rank_luck - l_rank_luck AS diff_luck,
    w_rank_sos - l_rank_sos AS diff_sos,
    w_rank_pythag - l_rank_pythag AS diff_pythag,
    w_rank_apl_off - l_rank_apl_off AS diff_apl_off,
    w_rank_efg_pct - l_rank_efg_pct AS diff_efg_pct,
    w_rank_to_pct - l_rank_to_pct AS diff_to_pct,
    w_rank_or_pct - l_rank_or_pct AS diff_or_pct,
    w_rank_ft_rate - l_rank_ft_rate AS diff_ft_rate,
    w_rank_defg_pct - l_rank_defg_pct AS diff_defg_pct,
    w_rank_adj_oe - l_rank_adj_oe AS diff_adj_oe,
    w_rank_adj_de - l_rank_adj_de AS diff_adj_de,
    w_rank_adj_tempo - l_rank_adj_tempo AS diff_adj_tempo,
    w_rank_avg_hgt - l_rank_avg_hgt AS diff_avg_hgt,
    w_rank_experience - l_rank_experience AS diff_experience,
    w_rank_hgt_eff - l_rank_hgt_eff AS diff_hgt_eff,
    w_rank_bench - l_rank_bench AS diff_bench,
    w_rank_continuity - l_rank_continuity AS diff_continuity
FROM matchup_ranks
