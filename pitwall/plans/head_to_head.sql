-- Games between each pair of teams in the 30 days up to the latest game time.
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
),
home AS (SELECT * FROM f WHERE home),
away AS (SELECT gameId, teamName AS away_team FROM f WHERE NOT home),
games AS (
    SELECT h.league, h.gameId AS game_id, h.game_time, h.teamName AS home_team,
           coalesce(a.away_team, h.opponentTeamName) AS other_team
    FROM home h LEFT JOIN away a ON a.gameId = h.gameId
),
bounds AS (SELECT max(game_time) AS as_of FROM games),
recent AS (
    SELECT games.* FROM games, bounds
    WHERE game_time > as_of - INTERVAL 30 DAY AND game_time <= as_of
)
SELECT league, least(home_team, other_team) AS team_a, greatest(home_team, other_team) AS team_b, game_id, game_time,
       CAST(row_number() OVER (PARTITION BY league, least(home_team, other_team), greatest(home_team, other_team)
                               ORDER BY game_time DESC, game_id DESC) AS INTEGER) AS rank
FROM recent
