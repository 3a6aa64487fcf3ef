WITH numbered AS (
    SELECT sales_order_id, order_status, valid_from,
           row_number() OVER (PARTITION BY sales_order_id ORDER BY valid_from)
           - row_number() OVER (PARTITION BY sales_order_id, order_status ORDER BY valid_from) AS island
    FROM $salesorderheader_snapshot
),
spells AS (
    SELECT sales_order_id, min(valid_from) AS entered_at, order_status FROM numbered
    GROUP BY sales_order_id, order_status, island
)
SELECT *, lead(entered_at) OVER w AS left_at, lead(order_status) OVER w AS next_status,
       (coalesce((lead(entered_at) OVER w)::DATE, DATE '2025-01-01') - entered_at::DATE)::INT AS days_in_status
FROM spells
WINDOW w AS (PARTITION BY sales_order_id ORDER BY entered_at)
