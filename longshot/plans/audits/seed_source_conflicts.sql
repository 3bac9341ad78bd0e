-- uses: clean_seeds
SELECT DISTINCT team_name, season, team_id, seed_num, provider_seed,
    CASE WHEN seed_num IS NULL THEN 'provider_only'
        WHEN provider_seed IS NULL THEN 'results_only' ELSE 'different' END AS conflict
FROM (SELECT DISTINCT * FROM raw_ratings) LEFT JOIN clean_seeds USING (team_name, season)
WHERE seed_num IS DISTINCT FROM provider_seed
