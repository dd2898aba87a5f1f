-- The standardised football game table.
WITH lines AS (SELECT DISTINCT * FROM game_lines),
g0 AS (
    SELECT league, schedule_season AS season, regexp_replace(schedule_week, '^\s+|\s+$', '', 'g') AS week,
           coalesce(CASE WHEN regexp_matches(regexp_replace(schedule_date, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$')
                         THEN CAST(try_strptime(regexp_replace(schedule_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') AS DATE) END,
                    CASE WHEN regexp_matches(regexp_replace(schedule_date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$')
                         THEN CAST(try_strptime(regexp_replace(schedule_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END) AS game_date,
           regexp_replace(team_home, '^\s+|\s+$', '', 'g') AS home_name, regexp_replace(team_away, '^\s+|\s+$', '', 'g') AS away_name, score_home, score_away,
           coalesce(upper(regexp_replace(schedule_playoff, '^\s+|\s+$', '', 'g')) = 'TRUE', false) AS playoff,
           coalesce(upper(regexp_replace(stadium_neutral, '^\s+|\s+$', '', 'g')) = 'TRUE', false) AS neutral,
           regexp_replace(team_favorite_id, '^\s+|\s+$', '', 'g') AS fav_id, spread_favorite,
           CASE WHEN regexp_matches(regexp_replace(over_under_line, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(over_under_line, '^\s+|\s+$', '', 'g') AS DOUBLE) END
               AS total_line,
           stadium, weather_temperature, weather_wind_mph, weather_detail
    FROM lines
),
aliases AS (
    SELECT league, name, min({'p': p, 'id': team_id}).id AS team_id
    FROM (SELECT league, regexp_replace(team_name, '^\s+|\s+$', '', 'g') AS name, team_id, 0 AS p FROM team_refs
          UNION ALL
          SELECT league, regexp_replace(team_name_short, '^\s+|\s+$', '', 'g') AS name, team_id, 1 AS p FROM team_refs)
    WHERE name IS NOT NULL
    GROUP BY league, name
),
g1 AS (
    SELECT g0.*, coalesce(h.team_id, g0.home_name) AS home_id, coalesce(a.team_id, g0.away_name) AS away_id
    FROM g0
    LEFT JOIN aliases h ON h.league = g0.league AND h.name = g0.home_name
    LEFT JOIN aliases a ON a.league = g0.league AND a.name = g0.away_name
    WHERE g0.game_date IS NOT NULL
),
g2 AS (
    SELECT *, strftime(game_date, '%Y%m%d') || away_id || home_id AS game_id FROM g1
),
g AS (
    SELECT * EXCLUDE (r) FROM (
        SELECT *, row_number() OVER (PARTITION BY league, game_id ORDER BY season ASC NULLS FIRST, week ASC NULLS FIRST, game_date ASC NULLS FIRST, home_name ASC NULLS FIRST, away_name ASC NULLS FIRST, home_id ASC NULLS FIRST, away_id ASC NULLS FIRST, score_home ASC NULLS FIRST, score_away ASC NULLS FIRST, playoff ASC NULLS FIRST, neutral ASC NULLS FIRST, fav_id ASC NULLS FIRST, spread_favorite ASC NULLS FIRST, total_line ASC NULLS FIRST, stadium ASC NULLS FIRST, weather_temperature ASC NULLS FIRST, weather_wind_mph ASC NULLS FIRST, weather_detail ASC NULLS FIRST) AS r
        FROM g2) WHERE r = 1
),
last_week AS (SELECT league, season, max(TRY_CAST(week AS INTEGER)) AS lw FROM g GROUP BY league, season),
stadium_types AS (SELECT stadium_name, min(lower(stadium_type)) AS stadium_type FROM venues GROUP BY stadium_name),
divs AS (
    SELECT league, team_id, min(team_division) AS d, min(team_division_pre2002) AS dp FROM team_refs GROUP BY ALL
),
games AS (
    SELECT g.*,
           coalesce(g.week = '1', false) AS first_week,
           coalesce(TRY_CAST(g.week AS INTEGER) = lw.lw, false) AS last_week,
           dayname(g.game_date) AS weekday,
           st.stadium_type,
           CASE WHEN g.season < 2002 THEN hd.dp ELSE hd.d END AS home_division,
           CASE WHEN g.season < 2002 THEN ad.dp ELSE ad.d END AS away_division,
           coalesce(g.weather_temperature < 36, false) AS cold,
           coalesce(g.weather_wind_mph > 12, false) AS windy,
           coalesce(contains(lower(g.weather_detail), 'rain') OR contains(lower(g.weather_detail), 'snow')
                    OR contains(lower(g.weather_detail), 'fog'), false) AS wet,
           g.score_home IS NOT NULL AND g.score_away IS NOT NULL AS played
    FROM g
    LEFT JOIN last_week lw ON lw.league = g.league AND lw.season = g.season
    LEFT JOIN stadium_types st ON st.stadium_name = g.stadium
    LEFT JOIN divs hd ON hd.league = g.league AND hd.team_id = g.home_id
    LEFT JOIN divs ad ON ad.league = g.league AND ad.team_id = g.away_id
)
SELECT game_id, league, season, week, game_date, home_id, away_id, score_home, score_away, playoff, neutral,
       first_week, last_week, weekday, stadium_type, home_division, away_division,
       coalesce(home_division = away_division, false) AS division_matchup, cold, windy, wet
FROM games
