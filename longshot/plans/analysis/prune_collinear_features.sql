-- uses: feature_correlations, feature_labels
WITH RECURSIVE turns (feature, turn) AS (
    SELECT feature, feature_pos + 1 FROM feature_labels WHERE feature != 'seed_diff'
    UNION ALL
    VALUES ('diff_adj_em', 16), ('diff_pythag', 17), ('diff_apl_off', 18), ('diff_avg_hgt', 19)
),
verdicts AS (
    SELECT feature, turn, NULL::VARCHAR AS nearest_kept, NULL::DOUBLE AS correlation, true AS is_kept, [feature] AS kept
    FROM turns
    WHERE turn = 1
    UNION ALL (
        SELECT turns.feature, turns.turn, if(c.correlation IS NULL, NULL, feature_b), c.correlation,
            coalesce(abs(c.correlation) < 0.75, true) AS stays, if(stays, list_append(kept, turns.feature), kept)
        FROM verdicts
        JOIN turns ON turns.turn = verdicts.turn + 1
        JOIN feature_correlations AS c ON feature_a = turns.feature AND list_contains(kept, feature_b)
        ORDER BY abs(c.correlation) DESC NULLS LAST, list_position(kept, feature_b)
        LIMIT 1
    )
)
SELECT * EXCLUDE (kept) FROM verdicts
