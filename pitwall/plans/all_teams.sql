-- Distinct team names on either side of game lines, per league.
SELECT DISTINCT league, team
FROM (
    SELECT league, regexp_replace(team_home, '^\s+|\s+$', '', 'g') AS team FROM game_lines
    UNION ALL
    SELECT league, regexp_replace(team_away, '^\s+|\s+$', '', 'g') AS team FROM game_lines
)
WHERE team IS NOT NULL AND team <> ''
