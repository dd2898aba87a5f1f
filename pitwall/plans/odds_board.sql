-- Moneylines, home spread and total per event and bookmaker of the latest snapshot.
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS r FROM odds_events)
    WHERE r = 1
),
books AS (
    SELECT id AS event_id, commence_time, home_team, away_team, unnest(bookmakers) AS b FROM latest
)
SELECT event_id, b.key AS bookmaker, commence_time, home_team, away_team,
       list_filter(flatten(list_transform(list_filter(b.markets, lambda m: m.key = 'h2h'), lambda m: m.outcomes)),
                   lambda o: o.name = home_team)[1].price AS home_ml,
       list_filter(flatten(list_transform(list_filter(b.markets, lambda m: m.key = 'h2h'), lambda m: m.outcomes)),
                   lambda o: o.name = away_team)[1].price AS away_ml,
       list_filter(flatten(list_transform(list_filter(b.markets, lambda m: m.key = 'spreads'), lambda m: m.outcomes)),
                   lambda o: o.name = home_team)[1].point AS home_spread,
       list_filter(flatten(list_transform(list_filter(b.markets, lambda m: m.key = 'totals'), lambda m: m.outcomes)),
                   lambda o: o.name = 'Over')[1].point AS total_line
FROM books
