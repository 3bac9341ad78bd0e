-- uses: contests
SELECT game_id, league_id, season, round_name,
    if(favorite_won, w_seed, l_seed) AS fav_seed,
    if(favorite_won, l_seed, w_seed) AS dog_seed,
    if(favorite_won, w_team_name, l_team_name) AS fav_team,
    if(favorite_won, l_team_name, w_team_name) AS dog_team,
    if(favorite_won, -1, 1) * COLUMNS('^diff_.*') + 0 AS '\0',
    dog_seed - fav_seed AS seed_diff,
    coalesce(dog_seed - fav_seed > 1, false) AS is_underdog,
    upset
FROM (
    SELECT * EXCLUDE (diff_adj_em, diff_pythag, diff_apl_off, diff_avg_hgt), w_seed <= l_seed AS favorite_won
    FROM contests
)
