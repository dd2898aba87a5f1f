-- The ledger with each bet's latest reported result.
WITH ledger AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bet_id ORDER BY analyzed_at) AS rn FROM bets) WHERE rn = 1
),
latest AS (
    SELECT bet_id, won, payout, result_date FROM (
        SELECT *, row_number() OVER (PARTITION BY bet_id ORDER BY recorded_at DESC, result_date DESC,
               CASE WHEN won THEN 2 WHEN NOT won THEN 1 ELSE 0 END DESC) AS r
        FROM settlements) WHERE r = 1
),
settled AS (
    SELECT l.bet_id, l.wager_amount, s.won, s.payout, s.result_date, s.bet_id IS NOT NULL AS settled
    FROM ledger l LEFT JOIN latest s ON l.bet_id = s.bet_id
)
SELECT * FROM settled
