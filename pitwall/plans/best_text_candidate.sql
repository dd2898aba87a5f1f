-- The recognised text to parse for each slip.
WITH c AS (
    SELECT slip_id, text, confidence, length(text) AS len FROM slip_texts WHERE text IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY slip_id ORDER BY
        CASE WHEN len > 50 THEN 0 ELSE 1 END,
        CASE WHEN len > 50 THEN -coalesce(confidence, 0) * len ELSE -CAST(len AS DOUBLE) END,
        text) AS r
    FROM c
)
SELECT slip_id, text, confidence, CAST(len AS INTEGER) AS length FROM ranked WHERE r = 1
