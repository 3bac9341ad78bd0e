-- uses: standardize_features, model_games, feature_labels
WITH centres AS (
    SELECT g.league_id, conf_short, feature, feature_pos, feature_label,
        count(*) AS n_games, sum(g.upset)::BIGINT AS n_upsets, avg(score) AS z
    FROM standardize_features UNPIVOT (score FOR name IN (COLUMNS('^z_')))
    JOIN feature_labels ON name = 'z_' || feature
    JOIN model_games AS g USING (game_id)
    JOIN (SELECT DISTINCT team_name AS dog_team, season, conf_short FROM raw_ratings) USING (dog_team, season)
    WHERE conf_short IS NOT NULL
    GROUP BY ALL
),
traits AS (
    SELECT *,
        row_number() OVER (PARTITION BY league_id, conf_short ORDER BY abs(z) DESC, feature_pos) AS place,
        CASE feature WHEN 'diff_win_pct' THEN z > 0 WHEN 'seed_diff' THEN z <= 0 ELSE z < 0 END AS strong,
        CASE WHEN feature != 'seed_diff' THEN feature_label
            WHEN strong THEN 'Small Seed Gap' ELSE 'Large Seed Gap' END AS words
    FROM centres
    QUALIFY place <= 3
)
SELECT league_id, conf_short, n_games, n_upsets, n_upsets / n_games AS upset_rate,
    row_number() OVER (PARTITION BY league_id ORDER BY upset_rate DESC, n_games DESC, conf_short) AS rate_rank,
    concat_ws(
        chr(10),
        'Strong: ' || string_agg(words, ', ' ORDER BY place) FILTER (strong),
        'Weak: ' || string_agg(words, ', ' ORDER BY place) FILTER (NOT strong)
    ) AS description
FROM traits
GROUP BY league_id, conf_short, n_games, n_upsets
