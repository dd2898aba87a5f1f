-- Record, scoring and home and away records per team, per season and overall.
WITH g AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY gameId, home) AS r FROM team_games) WHERE r = 1
),
t AS (
    SELECT *, CASE WHEN regexp_matches(gameDateTimeEst, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$')
                   THEN TRY_CAST(substr(gameDateTimeEst, 1, 19) AS TIMESTAMP) END AS game_time
    FROM g
),
f AS (
    SELECT *, CAST(year(game_time) - CASE WHEN month(game_time) < 6 THEN 1 ELSE 0 END AS INTEGER) AS season
    FROM t WHERE game_time IS NOT NULL
)
SELECT league, teamName, season, count(*) AS games,
       count(*) FILTER (WHERE win = 1) AS wins, count(*) FILTER (WHERE win = 0) AS losses,
       count(*) FILTER (WHERE win = 1) / count(*) AS win_pct,
       avg(teamScore) AS pts_per_game, avg(opponentScore) AS pts_allowed_per_game,
       count(*) FILTER (WHERE home AND win = 1) AS home_wins, count(*) FILTER (WHERE home AND win = 0) AS home_losses,
       count(*) FILTER (WHERE NOT home AND win = 1) AS away_wins,
       count(*) FILTER (WHERE NOT home AND win = 0) AS away_losses
FROM f
GROUP BY GROUPING SETS ((league, teamName, season), (league, teamName))
