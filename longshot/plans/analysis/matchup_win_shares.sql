-- uses: matchup_ranks
WITH shares AS (
    SELECT DISTINCT team_name || '_' || season AS team_season, wins / nullif(wins + losses, 0) AS share FROM raw_ratings
)
SELECT game_id, w.share AS w_win_pct, l.share AS l_win_pct, w.share - l.share AS diff_win_pct
FROM matchup_ranks JOIN shares AS w ON w.team_season = w_team_season JOIN shares AS l ON l.team_season = l_team_season
