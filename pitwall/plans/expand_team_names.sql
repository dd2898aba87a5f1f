-- Each name in game lines mapped to a full team name.
WITH names AS (
    SELECT DISTINCT league, name FROM (
        SELECT league, regexp_replace(team_home, '^\s+|\s+$', '', 'g') AS name FROM game_lines
        UNION ALL SELECT league, regexp_replace(team_away, '^\s+|\s+$', '', 'g') FROM game_lines)
    WHERE name IS NOT NULL AND name <> ''
),
full_names AS (SELECT DISTINCT league, regexp_replace(team_name, '^\s+|\s+$', '', 'g') AS name FROM team_refs),
nick AS (
    SELECT league, regexp_replace(team_name_short, '^\s+|\s+$', '', 'g') AS name, min(regexp_replace(team_name, '^\s+|\s+$', '', 'g')) AS full_name FROM team_refs GROUP BY 1, 2
)
SELECT n.league, n.name,
       CASE WHEN f.name IS NOT NULL THEN n.name ELSE coalesce(k.full_name, n.name) END AS full_name,
       f.name IS NOT NULL OR k.full_name IS NOT NULL AS matched
FROM names n
LEFT JOIN full_names f ON f.league = n.league AND f.name = n.name
LEFT JOIN nick k ON k.league = n.league AND k.name = n.name
