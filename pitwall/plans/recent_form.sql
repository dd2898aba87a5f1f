-- Each team's last ten results, newest first.
WITH g AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY gameId, home) AS r FROM team_games) WHERE r = 1
),
t AS (
    SELECT *, CASE WHEN regexp_matches(gameDateTimeEst, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$')
                   THEN TRY_CAST(substr(gameDateTimeEst, 1, 19) AS TIMESTAMP) END AS game_time
    FROM g
),
ranked AS (
    SELECT league, teamName, CASE WHEN win = 1 THEN 'W' ELSE 'L' END AS res, substr(opponentTeamName, 1, 15) AS opp,
           row_number() OVER (PARTITION BY league, teamName ORDER BY game_time DESC, gameId DESC) AS rank
    FROM t WHERE game_time IS NOT NULL
)
SELECT league, teamName, list(res ORDER BY rank) AS last10, list(opp ORDER BY rank) AS opponents,
       CAST(count(*) FILTER (WHERE rank <= 5 AND res = 'W') AS INTEGER) AS wins_last5,
       CAST(count(*) FILTER (WHERE res = 'W') AS INTEGER) AS wins_last10
FROM ranked WHERE rank <= 10
GROUP BY league, teamName
