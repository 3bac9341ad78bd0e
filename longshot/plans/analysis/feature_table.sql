-- uses: reframe_matchups
SELECT game_id, COLUMNS('diff'), upset FROM reframe_matchups
