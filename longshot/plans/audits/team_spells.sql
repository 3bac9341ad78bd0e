WITH held AS (
    SELECT DISTINCT provider_team_id, season, attribute, attribute_value
    FROM raw_teams UNPIVOT (attribute_value FOR attribute IN (team_name, conf_short, coach))
    WHERE provider_team_id IS NOT NULL
),
edges AS (
    SELECT *, lag(season) OVER w IS DISTINCT FROM season - 1 AS opens,
        lead(season) OVER w IS DISTINCT FROM season + 1 AS closes
    FROM held
    WINDOW w AS (PARTITION BY provider_team_id, attribute, attribute_value ORDER BY season)
),
spells AS (
    SELECT provider_team_id, attribute, attribute_value, o.season AS first_season, min(c.season) AS last_season
    FROM edges AS o JOIN edges AS c USING (provider_team_id, attribute, attribute_value)
    WHERE o.opens AND c.closes AND c.season >= o.season
    GROUP BY ALL
)
SELECT *,
    last_season = (SELECT max(season) FROM raw_teams AS t WHERE t.provider_team_id = s.provider_team_id) AS is_current
FROM spells AS s
