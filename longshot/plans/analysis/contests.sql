-- The matchups that are analysed, with all their columns.
-- uses: build_matchups
SELECT * FROM build_matchups WHERE (w_seed = 16 AND l_seed = 16) IS NOT TRUE
