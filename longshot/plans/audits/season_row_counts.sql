SELECT league_id, season,
    count(*) FILTER (origin = 'games') AS n_games,
    count(*) FILTER (origin = 'seedings') AS n_seedings,
    count(*) FILTER (origin = 'ratings') AS n_ratings,
    count(*) FILTER (origin = 'four_factors') AS n_four_factors,
    count(*) FILTER (origin = 'height') AS n_height,
    count(*) FILTER (origin = 'teams') AS n_teams,
    n_games > 0 AND 0 IN (n_ratings, n_four_factors, n_height) AS lacks_stats
FROM (
    SELECT league_id, season, 'games' AS origin FROM game_results
    UNION ALL SELECT league_id, season, 'seedings' FROM seedings
    UNION ALL SELECT league_id, season, 'ratings' FROM raw_ratings
    UNION ALL SELECT league_id, season, 'four_factors' FROM raw_four_factors
    UNION ALL SELECT league_id, season, 'height' FROM raw_height
    UNION ALL SELECT league_id, season, 'teams' FROM raw_teams
)
GROUP BY league_id, season
