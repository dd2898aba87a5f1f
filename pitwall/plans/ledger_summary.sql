-- Ledger totals in one row.
WITH ledger AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bet_id ORDER BY analyzed_at) AS rn FROM bets) WHERE rn = 1
),
k AS (
    SELECT *, CAST(wager_amount AS DOUBLE) AS w,
           CASE lower(trim(odds_format)) WHEN 'decimal' THEN 'decimal' WHEN 'fractional' THEN 'fractional'
                ELSE 'american' END AS kind
    FROM ledger
),
p AS (
    SELECT *,
           CASE WHEN kind = 'decimal' THEN CASE WHEN odds <> 0 THEN 1.0 / odds END
                WHEN kind = 'fractional' THEN CASE WHEN odds + 1 <> 0 THEN 1.0 / (odds + 1) END
                WHEN odds > 0 THEN 100.0 / (odds + 100) ELSE abs(odds) / (abs(odds) + 100) END AS implied,
           CASE WHEN kind = 'decimal' THEN w * odds WHEN kind = 'fractional' THEN w * (odds + 1)
                WHEN odds > 0 THEN w * (1 + odds / 100) WHEN odds < 0 THEN w * (1 + 100.0 / abs(odds)) END AS payout,
           CASE WHEN kind = 'decimal' THEN odds - 1 WHEN kind = 'fractional' THEN odds
                WHEN odds > 0 THEN odds / 100 WHEN odds < 0 THEN 100.0 / abs(odds) END AS b
    FROM k
),
e AS (
    SELECT *, CASE WHEN abs(implied * payout - w) < 1e-9 THEN 0.0 ELSE implied * payout - w END AS ev FROM p
),
priced AS (
    SELECT bet_id, implied, payout, ev, w, odds,
           CASE WHEN w <> 0 THEN 100.0 * ev / w END AS value_score,
           CASE WHEN implied IS NULL OR NOT (implied > 0 AND implied < 1) OR b IS NULL THEN NULL
                WHEN b <= 0 THEN 0.0
                ELSE least(greatest(CASE WHEN abs((b * implied - (1 - implied)) / b) < 1e-9 THEN 0.0
                                         ELSE (b * implied - (1 - implied)) / b END, 0.0), 0.25) END AS kelly,
           CASE WHEN payout IS NULL THEN 'Error' WHEN ev > 0.1 * w THEN 'GoodBet' WHEN ev < -0.1 * w THEN 'BadBet'
                ELSE 'Marginal' END AS recommendation,
           CASE WHEN payout IS NULL OR ev IS NULL THEN NULL
                ELSE least(greatest(50 + 100 * ev / greatest(w, 1.0), 0.0), 100.0) / CASE WHEN odds = 0 THEN 2 ELSE 1 END
           END AS confidence
    FROM e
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
SELECT count(*) AS total_bets,
       count(*) FILTER (WHERE s.won IS NOT NULL) AS with_result,
       count(*) FILTER (WHERE s.won) AS won_bets,
       CASE WHEN count(*) FILTER (WHERE s.won IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE s.won) / count(*) FILTER (WHERE s.won IS NOT NULL) ELSE 0.0 END AS win_rate,
       CAST(coalesce(sum(s.wager_amount), 0) AS DECIMAL(28, 2)) AS total_wagered,
       CAST(coalesce(sum(s.payout), 0) AS DECIMAL(28, 2)) AS total_payout,
       CAST(coalesce(sum(s.payout), 0) - coalesce(sum(s.wager_amount), 0) AS DECIMAL(28, 2)) AS net_profit,
       CAST(coalesce(sum(CASE WHEN s.settled THEN s.payout - s.wager_amount END), 0) AS DECIMAL(28, 2))
           AS settled_net_profit,
       count(*) FILTER (WHERE p.recommendation = 'GoodBet') AS good_bets
FROM settled s JOIN priced p ON s.bet_id = p.bet_id
