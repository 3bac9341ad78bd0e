-- uses: season_row_counts
SELECT season, sum(COLUMNS(['n_ratings', 'n_four_factors', 'n_height', 'n_teams']))::BIGINT
FROM season_row_counts
WHERE n_ratings + n_four_factors + n_height + n_teams > 0
GROUP BY season
