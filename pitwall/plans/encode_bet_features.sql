-- The numeric feature row of each bet.
WITH ledger AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bet_id ORDER BY analyzed_at) AS rn FROM bets) WHERE rn = 1
)
SELECT bet_id, CAST(odds AS DOUBLE) AS odds,
       CASE WHEN odds_format = 'American' THEN 0.0 ELSE 1.0 END AS odds_format_code,
       CASE bet_type WHEN 'Spread' THEN 1.0 WHEN 'OverUnder' THEN 2.0 ELSE 0.0 END AS bet_type_code,
       CASE sport WHEN 'NBA' THEN 1.0 WHEN 'MLB' THEN 2.0 WHEN 'NHL' THEN 3.0 WHEN 'Soccer' THEN 4.0
                  WHEN 'NASCAR' THEN 5.0 ELSE 0.0 END AS sport_code,
       coalesce(spread, 0.0) AS spread, coalesce(over_under, 0.0) AS over_under,
       0.0 AS team1_win_rate, 0.0 AS team2_win_rate, 0.0 AS team1_avg_points_for, 0.0 AS team2_avg_points_for,
       0.0 AS team1_avg_points_against, 0.0 AS team2_avg_points_against, 0.0 AS player_avg_rushing_yards,
       0.0 AS player_avg_receiving_yards, 0.0 AS player_touchdown_rate, 0.0 AS player_avg_points
FROM ledger
