WITH months AS (
    SELECT order_month, order_year, order_year * 12 + order_month_num AS n, total_revenue,
           (total_revenue * 100)::HUGEINT AS cents
    FROM $gold_sales_summary
    WHERE order_month IS NOT NULL
)
SELECT a.order_month, a.total_revenue,
       round(((a.cents - m.cents) * 100000 // nullif(m.cents, 0)) * 0.001, 2) AS month_growth_pct,
       round(((a.cents - y.cents) * 100000 // nullif(y.cents, 0)) * 0.001, 2) AS year_growth_pct,
       (SELECT sum(total_revenue) FROM months b WHERE b.order_year = a.order_year AND b.n <= a.n)
           AS year_to_date_revenue
FROM months a
LEFT JOIN months m ON m.n = a.n - 1
LEFT JOIN months y ON y.n = a.n - 12
