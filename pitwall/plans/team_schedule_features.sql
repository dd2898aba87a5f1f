-- Per team game: previous-five means and rest, fatigue and road-trip features.
WITH g AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY gameId, home) AS r FROM team_games) WHERE r = 1
),
t AS (
    SELECT league, gameId, teamName, home, teamScore, opponentScore, assists, reboundsTotal, turnovers,
           CASE WHEN isnan(fieldGoalsPercentage) THEN NULL ELSE fieldGoalsPercentage END AS fg,
           CASE WHEN isnan(threePointersPercentage) THEN NULL ELSE threePointersPercentage END AS tp,
           CASE WHEN regexp_matches(gameDateTimeEst, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$')
                THEN TRY_CAST(substr(gameDateTimeEst, 1, 19) AS TIMESTAMP) END AS game_time
    FROM g
),
f AS (
    SELECT *,
           floor(epoch(game_time - lag(game_time) OVER w) / 86400) AS gap1,
           floor(epoch(game_time - lag(game_time, 2) OVER w) / 86400) AS gap2,
           floor(epoch(game_time - lag(game_time, 3) OVER w) / 86400) AS gap3,
           sum(CAST(home AS INTEGER)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS home_seen,
           max(CASE WHEN home THEN game_time END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_home,
           count(*) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_games,
           count(*) OVER (PARTITION BY league, teamName ORDER BY CAST(epoch(CAST(game_time AS DATE)) / 86400 AS BIGINT)
                          RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING) AS prior_7_days,
           avg(teamScore) OVER w5 AS roll_pts, avg(opponentScore) OVER w5 AS roll_pts_allowed,
           avg(assists) OVER w5 AS roll_ast, avg(reboundsTotal) OVER w5 AS roll_reb, avg(turnovers) OVER w5 AS roll_tov,
           avg(fg) OVER w5 AS roll_fg_pct, avg(tp) OVER w5 AS roll_3p_pct
    FROM t
    WHERE game_time IS NOT NULL
    WINDOW w AS (PARTITION BY league, teamName ORDER BY game_time, gameId),
           w5 AS (PARTITION BY league, teamName ORDER BY game_time, gameId ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT league, gameId, teamName, home, game_time,
       CAST(year(game_time) - CASE WHEN month(game_time) < 6 THEN 1 ELSE 0 END AS INTEGER) AS season,
       roll_pts, roll_pts_allowed, roll_ast, roll_reb, roll_tov, roll_fg_pct, roll_3p_pct,
       CAST(coalesce(gap1, 7) AS INTEGER) AS days_rest,
       CASE WHEN coalesce(gap1, 7) <= 1 THEN 1 ELSE 0 END AS back_to_back,
       CAST(least(prior_games, 7) AS INTEGER) AS games_last_7_rows,
       CAST(prior_7_days AS INTEGER) AS games_prior_7_days,
       CASE WHEN gap2 <= 3 THEN 1 ELSE 0 END AS three_in_4,
       CASE WHEN gap3 <= 4 THEN 1 ELSE 0 END AS four_in_5,
       CAST(CASE WHEN home THEN 0 ELSE sum(CASE WHEN home THEN 0 ELSE 1 END) OVER (
           PARTITION BY league, teamName, home_seen ORDER BY game_time, gameId
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS INTEGER) AS road_trip_game,
       CAST(CASE WHEN home OR last_home IS NULL THEN 0 ELSE floor(epoch(game_time - last_home) / 86400) END AS INTEGER)
           AS days_since_home
FROM f
