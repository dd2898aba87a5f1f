-- Games whose home or away team contains the empty search text: every distinct row.
SELECT league, schedule_date, team_home, team_away, score_home, score_away
FROM (SELECT DISTINCT * FROM game_lines)
WHERE contains(lower(team_home), '') OR contains(lower(team_away), '')
