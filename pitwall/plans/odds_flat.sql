-- One row per snapshot, bookmaker, market and outcome.
WITH b AS (
    SELECT id AS event_id, sport_key, commence_time, home_team, away_team, fetched_at, unnest(bookmakers) AS b
    FROM odds_events WHERE home_team IS NOT NULL AND away_team IS NOT NULL
),
m AS (SELECT *, unnest(b.markets) AS m FROM b),
o AS (SELECT *, unnest(m.outcomes) AS o FROM m)
SELECT event_id, sport_key, commence_time, home_team, away_team, fetched_at, b.key AS bookmaker,
       b.last_update AS bookmaker_update, m.key AS market, m.last_update AS market_update, o.name AS outcome,
       o.price AS price, o.point AS point
FROM o
