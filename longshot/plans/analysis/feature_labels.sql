-- The model features in vector order, with their display labels.
SELECT feature, feature_pos::BIGINT AS feature_pos, feature_label
FROM (
    VALUES
        (0, 'diff_luck', 'Luck'),
        (1, 'diff_sos', 'Strength of Schedule'),
        (2, 'diff_efg_pct', 'Effective FG%'),
        (3, 'diff_to_pct', 'Turnover Rate'),
        (4, 'diff_or_pct', 'Off. Rebounding'),
        (5, 'diff_ft_rate', 'FT Rate'),
        (6, 'diff_defg_pct', 'Def. eFG%'),
        (7, 'diff_adj_oe', 'Adj. Off. Efficiency'),
        (8, 'diff_adj_de', 'Adj. Def. Efficiency'),
        (9, 'diff_adj_tempo', 'Tempo'),
        (10, 'diff_experience', 'Experience'),
        (11, 'diff_hgt_eff', 'Height Efficiency'),
        (12, 'diff_bench', 'Bench Depth'),
        (13, 'diff_continuity', 'Continuity'),
        (14, 'diff_win_pct', 'Win %'),
        (15, 'seed_diff', 'Seed Gap')
) AS labels (feature_pos, feature, feature_label)
