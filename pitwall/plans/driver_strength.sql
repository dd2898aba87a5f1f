-- Strength per driver, season and track type from rounded mean finishes.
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
yearly AS (
    SELECT series, driver, year, round_even(avg(finishing_position), 1) AS season_mean,
           round_even(avg(start), 1) AS start_mean
    FROM enhanced GROUP BY ALL
),
recent AS (
    SELECT series, driver, year, round_even(avg(finishing_position), 1) AS last5_mean FROM (
        SELECT *, row_number() OVER (PARTITION BY series, driver, year ORDER BY race_num DESC) AS r
        FROM enhanced WHERE finishing_position IS NOT NULL) WHERE r <= 5
    GROUP BY ALL
),
by_type AS (
    SELECT series, driver, year, track_type, round_even(avg(finishing_position), 1) AS type_mean
    FROM enhanced GROUP BY ALL
),
y AS (SELECT yearly.*, recent.last5_mean FROM yearly LEFT JOIN recent USING (series, driver, year)),
j AS (
    SELECT k.series, k.driver, k.year, k.track_type,
           y.season_mean, y.last5_mean, k.type_mean, y.start_mean,
           yp.season_mean AS season_mean_p, yp.last5_mean AS last5_mean_p, kp.type_mean AS type_mean_p,
           yp.start_mean AS start_mean_p
    FROM by_type k
    LEFT JOIN y ON y.series = k.series AND y.driver = k.driver AND y.year = k.year
    LEFT JOIN y yp ON yp.series = k.series AND yp.driver = k.driver AND yp.year = k.year - 1
    LEFT JOIN by_type kp ON kp.series = k.series AND kp.driver = k.driver AND kp.year = k.year - 1
                        AND kp.track_type = k.track_type
),
s AS (
    SELECT *,
           CASE WHEN season_mean IS NOT NULL THEN 20.0 / greatest(season_mean, 1.0) END AS s1, CASE WHEN last5_mean IS NOT NULL THEN 20.0 / greatest(last5_mean, 1.0) END AS s2,
           CASE WHEN type_mean IS NOT NULL THEN 20.0 / greatest(type_mean, 1.0) END AS s3,
           CASE WHEN season_mean_p IS NOT NULL THEN 20.0 / greatest(season_mean_p, 1.0) END AS p1, CASE WHEN last5_mean_p IS NOT NULL THEN 20.0 / greatest(last5_mean_p, 1.0) END AS p2,
           CASE WHEN type_mean_p IS NOT NULL THEN 20.0 / greatest(type_mean_p, 1.0) END AS p3
    FROM j
)
SELECT series, driver, year, track_type,
       CASE WHEN season_mean IS NOT NULL THEN
                (0.4 * s1 + 0.3 * coalesce(s2, s1) + 0.3 * coalesce(s3, s1))
                * (1.0 + 0.005 * (20.0 - coalesce(start_mean, 20.0)))
            WHEN season_mean_p IS NOT NULL THEN
                (0.4 * p1 + 0.3 * coalesce(p2, p1) + 0.3 * coalesce(p3, p1))
                * (1.0 + 0.005 * (20.0 - coalesce(start_mean_p, 20.0)))
            ELSE 0.5 END AS strength
FROM s
