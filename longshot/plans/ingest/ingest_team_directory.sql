-- uses: fetched_objects
SELECT league_id, texts['team_name'] AS team_name, integers['season'] AS season,
    integers['provider_team_id'] AS provider_team_id, texts['conf_short'] AS conf_short, texts['coach'] AS coach,
    texts['arena'] AS arena, texts['arena_city'] AS arena_city, texts['arena_state'] AS arena_state
FROM fetched_objects
WHERE is_current AND endpoint = 'teams'
