"""Team statistics compared in a matchup, and the feature sets used by the models."""

from __future__ import annotations

# Ranked measures to compare, keyed by the cleaned table that contains them.
COMPARED_MEASURES = {
    "ratings": ("adj_em", "luck", "sos", "pythag", "apl_off"),
    "four_factors": (
        "efg_pct",
        "to_pct",
        "or_pct",
        "ft_rate",
        "defg_pct",
        "adj_oe",
        "adj_de",
        "adj_tempo",
    ),
    "height": ("avg_hgt", "experience", "hgt_eff", "bench", "continuity"),
}

WIN_PCT_DIFF = "diff_win_pct"
SEED_DIFF = "seed_diff"

MEASURES = tuple(
    measure for measures in COMPARED_MEASURES.values() for measure in measures
)
DIFFERENCES = (*(f"diff_{measure}" for measure in MEASURES), WIN_PCT_DIFF)

# Model features in vector order, with their display labels. Four differences are excluded
# because they are nearly collinear with other features: adj_em, pythag, apl_off and avg_hgt.
FEATURE_LABELS = {
    "diff_luck": "Luck",
    "diff_sos": "Strength of Schedule",
    "diff_efg_pct": "Effective FG%",
    "diff_to_pct": "Turnover Rate",
    "diff_or_pct": "Off. Rebounding",
    "diff_ft_rate": "FT Rate",
    "diff_defg_pct": "Def. eFG%",
    "diff_adj_oe": "Adj. Off. Efficiency",
    "diff_adj_de": "Adj. Def. Efficiency",
    "diff_adj_tempo": "Tempo",
    "diff_experience": "Experience",
    "diff_hgt_eff": "Height Efficiency",
    "diff_bench": "Bench Depth",
    "diff_continuity": "Continuity",
    WIN_PCT_DIFF: "Win %",
    SEED_DIFF: "Seed Gap",
}

FEATURES = tuple(FEATURE_LABELS)
CURATED_DIFFERENCES = tuple(feature for feature in FEATURES if feature != SEED_DIFF)
RANK_FEATURES = tuple(
    feature for feature in CURATED_DIFFERENCES if feature != WIN_PCT_DIFF
)
Z_SCORES = tuple(f"z_{feature}" for feature in FEATURES)

# The features on which the archetypes usually differ most.
LEADING_FEATURES = ("diff_adj_oe", SEED_DIFF, "diff_adj_de", "diff_sos")

FEATURE_SETS = {
    "differences": DIFFERENCES,
    "curated": CURATED_DIFFERENCES,
    "model": FEATURES,
    "ranks": RANK_FEATURES,
}
