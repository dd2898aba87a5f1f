-- Names only in game lines or only in the team list, per league.
WITH a AS (
    SELECT league, name, count(*) AS n
    FROM (SELECT league, regexp_replace(team_home, '^\s+|\s+$', '', 'g') AS name FROM game_lines
          UNION ALL
          SELECT league, regexp_replace(team_away, '^\s+|\s+$', '', 'g') AS name FROM game_lines)
    WHERE name IS NOT NULL
    GROUP BY league, name
),
b AS (
    SELECT league, regexp_replace(team_name, '^\s+|\s+$', '', 'g') AS name, count(*) AS n
    FROM team_refs WHERE team_name IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(a.league, b.league) AS league, coalesce(a.name, b.name) AS name,
       CASE WHEN b.n IS NULL THEN 'lines_only' ELSE 'refs_only' END AS side,
       coalesce(a.n, b.n) AS rows
FROM a FULL OUTER JOIN b ON a.league = b.league AND a.name = b.name
WHERE a.n IS NULL OR b.n IS NULL
