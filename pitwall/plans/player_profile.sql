-- Each player's latest season line.
WITH p AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY season DESC, (team = 'TOT') DESC, g DESC NULLS LAST,
                                 team) AS r,
           count(DISTINCT season) OVER (PARTITION BY player_id) AS seasons
    FROM player_seasons
)
SELECT player_id, player, season, team, pos, age, g, pts_per_game, trb_per_game, ast_per_game, fg_percent,
       x3p_percent, ft_percent, coalesce(pts_per_game >= 20, false) AS is_all_star, seasons
FROM p WHERE r = 1
