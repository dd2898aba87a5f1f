-- Games, wins, non-wins and win share per team and venue side.
WITH g AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY gameId, home) AS r FROM team_games) WHERE r = 1
)
SELECT league, teamName, CASE WHEN home THEN 'home' ELSE 'away' END AS venue, count(*) AS games,
       count(*) FILTER (WHERE win = 1) AS wins, count(*) - count(*) FILTER (WHERE win = 1) AS non_wins,
       count(*) FILTER (WHERE win = 1) / count(*) AS win_pct
FROM g GROUP BY 1, 2, 3
