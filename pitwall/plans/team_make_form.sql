-- Season-to-date team and make form from earlier races of the same season.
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
team_races AS (
    SELECT series, year, team_name, race_num,
           count(*) FILTER (WHERE finishing_position = 1) AS w,
           count(*) FILTER (WHERE finishing_position <= 5) AS t5,
           sum(finishing_position) AS fs, count(finishing_position) AS fn
    FROM clean WHERE team_name IS NOT NULL GROUP BY ALL
),
team_form AS (
    SELECT series, year, team_name, race_num,
           CAST(coalesce(sum(w) OVER p, 0) AS INTEGER) AS team_prior_wins,
           CAST(coalesce(sum(t5) OVER p, 0) AS INTEGER) AS team_prior_top5,
           CASE WHEN coalesce(sum(fn) OVER p, 0) > 0 THEN sum(fs) OVER p / sum(fn) OVER p ELSE 20.0 END
               AS team_prior_avg_finish
    FROM team_races
    WINDOW p AS (PARTITION BY series, year, team_name ORDER BY race_num
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
make_races AS (
    SELECT series, year, manu, race_num, count(*) FILTER (WHERE finishing_position = 1) AS w, count(*) AS n
    FROM clean WHERE manu IS NOT NULL GROUP BY ALL
),
make_form AS (
    SELECT series, year, manu, race_num,
           CAST(coalesce(sum(w) OVER p, 0) AS INTEGER) AS make_prior_wins,
           CASE WHEN coalesce(sum(n) OVER p, 0) > 0 THEN coalesce(sum(w) OVER p, 0) / sum(n) OVER p ELSE 0.0 END
               AS make_prior_win_share
    FROM make_races
    WINDOW p AS (PARTITION BY series, year, manu ORDER BY race_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT c.series, c.year, c.race_num, c.driver, t.team_prior_wins, t.team_prior_top5, t.team_prior_avg_finish,
       m.make_prior_wins, m.make_prior_win_share
FROM clean c
LEFT JOIN team_form t ON c.series = t.series AND c.year = t.year AND c.team_name = t.team_name AND c.race_num = t.race_num
LEFT JOIN make_form m ON c.series = m.series AND c.year = m.year AND c.manu = m.manu AND c.race_num = m.race_num
