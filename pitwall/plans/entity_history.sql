-- Each team's ten latest games with opponent, result, score and venue.
WITH g AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY gameId, home) AS r FROM team_games) WHERE r = 1
),
t AS (
    SELECT *, CASE WHEN regexp_matches(gameDateTimeEst, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$')
                   THEN TRY_CAST(substr(gameDateTimeEst, 1, 19) AS TIMESTAMP) END AS game_time
    FROM g
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY league, teamName ORDER BY game_time DESC, gameId DESC) AS rank
    FROM t WHERE game_time IS NOT NULL
)
SELECT league, teamName, CAST(rank AS INTEGER) AS rank, gameId, game_time, opponentTeamName AS opponent,
       CASE WHEN win = 1 THEN 'W' ELSE 'L' END AS result,
       CAST(teamScore AS VARCHAR) || '-' || CAST(opponentScore AS VARCHAR) AS score,
       CASE WHEN home THEN 'home' ELSE 'away' END AS venue
FROM ranked WHERE rank <= 10
