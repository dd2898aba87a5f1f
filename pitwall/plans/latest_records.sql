-- The newest fifty bets, newest first.
WITH ledger AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bet_id ORDER BY analyzed_at) AS rn FROM bets) WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY analyzed_at DESC, bet_id DESC) AS INTEGER) AS rank, bet_id, analyzed_at,
       sport, bet_type, odds, wager_amount
FROM ledger ORDER BY analyzed_at DESC, bet_id DESC LIMIT 50
