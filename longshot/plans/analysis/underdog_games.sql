-- uses: reframe_matchups
SELECT * EXCLUDE (is_underdog) FROM reframe_matchups WHERE is_underdog
