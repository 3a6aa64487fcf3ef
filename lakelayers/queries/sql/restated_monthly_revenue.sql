-- last_load = 2024-11-01
WITH reported AS (
    SELECT strftime(order_date, '%Y-%m') AS label, count(DISTINCT sales_order_id) AS n, sum(line_total) AS revenue
    FROM $sales_landed_through
    GROUP BY 1
),
latest AS (
    SELECT strftime(order_date, '%Y-%m') AS label, count(DISTINCT sales_order_id) AS n, sum(line_total) AS revenue
    FROM $silver_salesorder
    GROUP BY 1
)
SELECT coalesce(r.label, l.label) AS order_month, ifnull(r.n, 0) AS reported_orders, ifnull(l.n, 0) AS current_orders,
       ifnull(r.revenue, 0) AS reported_revenue, ifnull(l.revenue, 0) AS current_revenue,
       current_revenue - reported_revenue AS revenue_change
FROM reported r
FULL JOIN latest l ON r.label IS NOT DISTINCT FROM l.label
