-- Each driver compared with the next driver by name in the same series.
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
p AS (
    SELECT series, driver, CAST(count(*) AS DOUBLE) AS races,
           CAST(count(*) FILTER (WHERE finishing_position = 1) AS DOUBLE) AS wins,
           100.0 * count(*) FILTER (WHERE finishing_position = 1) / count(*) AS win_pct,
           CAST(count(*) FILTER (WHERE finishing_position <= 5) AS DOUBLE) AS top5,
           CAST(count(*) FILTER (WHERE finishing_position <= 10) AS DOUBLE) AS top10,
           CAST(count(*) FILTER (WHERE start = 1) AS DOUBLE) AS poles,
           CAST(sum(coalesce(laps_led, 0)) AS DOUBLE) AS laps_led,
           CAST(count(*) FILTER (WHERE status IS NULL OR status <> 'running') AS DOUBLE) AS dnfs,
           avg(start) AS avg_start, avg(finishing_position) AS avg_finish
    FROM clean GROUP BY series, driver
),
long AS (
    UNPIVOT p ON races, wins, win_pct, top5, top10, poles, laps_led, dnfs, avg_start, avg_finish
    INTO NAME measure VALUE value
),
pairs AS (
    SELECT series, driver AS driver_a, lead(driver) OVER (PARTITION BY series ORDER BY driver) AS driver_b FROM p
),
m AS (SELECT unnest(['races', 'wins', 'win_pct', 'top5', 'top10', 'poles', 'laps_led', 'dnfs', 'avg_start',
                     'avg_finish']) AS measure),
j AS (
    SELECT pairs.series, pairs.driver_a, pairs.driver_b, m.measure, a.value AS value_a, b.value AS value_b
    FROM pairs CROSS JOIN m
    LEFT JOIN long a ON a.series = pairs.series AND a.driver = pairs.driver_a AND a.measure = m.measure
    LEFT JOIN long b ON b.series = pairs.series AND b.driver = pairs.driver_b AND b.measure = m.measure
    WHERE pairs.driver_b IS NOT NULL
)
SELECT series, driver_a, driver_b, measure, value_a, value_b, value_a - value_b AS diff,
       CASE WHEN value_a IS NULL OR value_b IS NULL THEN NULL
            WHEN abs(value_a - value_b) < 0.01 THEN 'tie'
            WHEN measure IN ('dnfs', 'avg_start', 'avg_finish') THEN CASE WHEN value_a - value_b < 0 THEN 'a' ELSE 'b' END
            ELSE CASE WHEN value_a - value_b > 0 THEN 'a' ELSE 'b' END END AS better
FROM j
