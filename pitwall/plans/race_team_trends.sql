-- Team results overall, per season, per track type and per leading driver, 2015 to 2030.
WITH typed AS (
    SELECT series,
           CASE WHEN regexp_matches(regexp_replace(Season, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(Season, '^\s+|\s+$', '', 'g') AS INTEGER) END AS year,
           CASE WHEN regexp_matches(regexp_replace(Race, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(Race, '^\s+|\s+$', '', 'g') AS INTEGER) END AS race_num,
           NULLIF(trim(regexp_replace(Driver, '\s+', ' ', 'g')), '') AS driver,
           NULLIF(trim(regexp_replace(Name, '\s+', ' ', 'g')), '') AS race_name,
           NULLIF(trim(regexp_replace(Track, '\s+', ' ', 'g')), '') AS track,
           NULLIF(trim(regexp_replace(Team, '\s+', ' ', 'g')), '') AS team_name,
           NULLIF(trim(regexp_replace(Make, '\s+', ' ', 'g')), '') AS manu,
           CASE WHEN regexp_matches(regexp_replace(Car, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(Car, '^\s+|\s+$', '', 'g') AS INTEGER) END AS car_num,
           CASE WHEN regexp_matches(regexp_replace(Start, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(Start, '^\s+|\s+$', '', 'g') AS INTEGER) END AS start,
           CASE WHEN regexp_matches(regexp_replace(Finish, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(Finish, '^\s+|\s+$', '', 'g') AS INTEGER) END AS finishing_position,
           CASE WHEN regexp_matches(regexp_replace(Laps, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(Laps, '^\s+|\s+$', '', 'g') AS INTEGER) END AS laps,
           CASE WHEN regexp_matches(regexp_replace(Led, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(Led, '^\s+|\s+$', '', 'g') AS INTEGER) END AS laps_led,
           lower(regexp_replace(Status, '^\s+|\s+$', '', 'g')) AS status,
           CASE WHEN regexp_matches(regexp_replace(S1, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(S1, '^\s+|\s+$', '', 'g') AS INTEGER) END AS stage_1,
           CASE WHEN regexp_matches(regexp_replace(S2, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(S2, '^\s+|\s+$', '', 'g') AS INTEGER) END AS stage_2,
           CASE WHEN regexp_matches(regexp_replace(Pts, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(Pts, '^\s+|\s+$', '', 'g') AS INTEGER) END AS points,
           loaded_at
    FROM race_entries
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY series, year, race_num, driver
        ORDER BY loaded_at DESC NULLS LAST, race_name DESC NULLS LAST, track DESC NULLS LAST,
                 team_name DESC NULLS LAST, manu DESC NULLS LAST, car_num DESC NULLS LAST, start DESC NULLS LAST,
                 finishing_position DESC NULLS LAST, laps DESC NULLS LAST, laps_led DESC NULLS LAST,
                 status DESC NULLS LAST, stage_1 DESC NULLS LAST, stage_2 DESC NULLS LAST, points DESC NULLS LAST) AS rn
    FROM typed
    WHERE year IS NOT NULL AND race_num IS NOT NULL AND driver IS NOT NULL AND year >= 2012
),
clean AS (
    SELECT series, year, race_num, driver, race_name, track, team_name, manu, car_num, start, finishing_position,
           laps, laps_led, status, stage_1, stage_2, points,
           CASE WHEN finishing_position = 1 THEN 1 ELSE 0 END AS race_win,
           CASE WHEN finishing_position <= 5 THEN 1 ELSE 0 END AS top5_finish,
           CASE WHEN finishing_position <= 10 THEN 1 ELSE 0 END AS top10_finish
    FROM ranked WHERE rn = 1
),
enhanced AS (
    SELECT *,
           CASE WHEN regexp_matches(lower(track), 'dirt') THEN 'Dirt'
                WHEN regexp_matches(lower(track), 'bristol|martinsville|richmond|iowa|north wilkesboro') THEN 'Short Track'
                WHEN regexp_matches(lower(track), 'daytona|talladega|atlanta') THEN 'Superspeedway'
                WHEN regexp_matches(lower(track), 'road|glen|sonoma|circuit|roval|chicago street') THEN 'Road Course'
                ELSE 'Speedway' END AS track_type
    FROM clean
),
t AS (SELECT * FROM enhanced WHERE year BETWEEN 2015 AND 2030 AND team_name IS NOT NULL),
drivers AS (
    SELECT team_name, 'driver' AS level, driver AS bucket, count(*) AS entries,
           count(*) FILTER (WHERE finishing_position = 1) AS wins,
           count(*) FILTER (WHERE finishing_position <= 5) AS top5,
           count(*) FILTER (WHERE finishing_position <= 10) AS top10,
           count(*) FILTER (WHERE finishing_position = 1) / count(*) AS win_rate,
           count(*) FILTER (WHERE finishing_position <= 5) / count(*) AS top5_rate,
           count(*) FILTER (WHERE finishing_position <= 10) / count(*) AS top10_rate,
           avg(finishing_position) AS avg_finish,
           row_number() OVER (PARTITION BY team_name ORDER BY count(*) DESC, driver) AS r
    FROM t GROUP BY team_name, driver
)
SELECT team_name, 'overall' AS level, CAST(NULL AS VARCHAR) AS bucket, count(*) AS entries,
           count(*) FILTER (WHERE finishing_position = 1) AS wins,
           count(*) FILTER (WHERE finishing_position <= 5) AS top5,
           count(*) FILTER (WHERE finishing_position <= 10) AS top10,
           count(*) FILTER (WHERE finishing_position = 1) / count(*) AS win_rate,
           count(*) FILTER (WHERE finishing_position <= 5) / count(*) AS top5_rate,
           count(*) FILTER (WHERE finishing_position <= 10) / count(*) AS top10_rate,
           avg(finishing_position) AS avg_finish FROM t GROUP BY team_name
UNION ALL
SELECT team_name, 'season', CAST(year AS VARCHAR), count(*) AS entries,
           count(*) FILTER (WHERE finishing_position = 1) AS wins,
           count(*) FILTER (WHERE finishing_position <= 5) AS top5,
           count(*) FILTER (WHERE finishing_position <= 10) AS top10,
           count(*) FILTER (WHERE finishing_position = 1) / count(*) AS win_rate,
           count(*) FILTER (WHERE finishing_position <= 5) / count(*) AS top5_rate,
           count(*) FILTER (WHERE finishing_position <= 10) / count(*) AS top10_rate,
           avg(finishing_position) AS avg_finish FROM t GROUP BY team_name, year
UNION ALL
SELECT team_name, 'track_type', track_type, count(*) AS entries,
           count(*) FILTER (WHERE finishing_position = 1) AS wins,
           count(*) FILTER (WHERE finishing_position <= 5) AS top5,
           count(*) FILTER (WHERE finishing_position <= 10) AS top10,
           count(*) FILTER (WHERE finishing_position = 1) / count(*) AS win_rate,
           count(*) FILTER (WHERE finishing_position <= 5) / count(*) AS top5_rate,
           count(*) FILTER (WHERE finishing_position <= 10) / count(*) AS top10_rate,
           avg(finishing_position) AS avg_finish FROM t GROUP BY team_name, track_type
UNION ALL
SELECT team_name, level, bucket, entries, wins, top5, top10, win_rate, top5_rate, top10_rate, avg_finish
FROM drivers WHERE r <= 20
