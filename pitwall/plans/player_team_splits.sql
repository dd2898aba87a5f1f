-- Seasons and plain mean points, rebounds and assists per player and team.
SELECT player_id, team, count(DISTINCT season) AS seasons, avg(pts_per_game) AS avg_pts,
       avg(trb_per_game) AS avg_trb, avg(ast_per_game) AS avg_ast
FROM player_seasons WHERE team <> 'TOT'
GROUP BY player_id, team
