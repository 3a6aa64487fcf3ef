-- DuckDB divides decimals as doubles, so quotients are taken in whole millionths and rounded from there.
SELECT strftime(order_date, '%Y-%m') AS order_month, year(order_date)::INT AS order_year,
       month(order_date)::INT AS order_month_num, count(DISTINCT sales_order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, sum(order_qty)::BIGINT AS total_units_sold,
       round(sum(line_total), 2) AS total_revenue, round(sum(tax_amt), 2) AS total_tax,
       round(sum(freight), 2) AS total_freight, round(sum(s.total_due), 2) AS total_due,
       round(((sum(s.total_due) * 1000000)::HUGEINT // count(s.total_due)) * 0.000001, 2) AS avg_order_value,
       round(((sum(line_total) * 1000000)::HUGEINT // total_orders) * 0.000001, 2) AS revenue_per_order,
       count(DISTINCT sales_order_id) FILTER (online_order_flag) AS online_orders,
       count(DISTINCT sales_order_id) FILTER (NOT online_order_flag) AS offline_orders,
       ((2000 * online_orders + total_orders) // (2 * total_orders)) / 10 AS online_order_pct
FROM $silver_salesorder s
GROUP BY 1, 2, 3
ORDER BY 1 NULLS FIRST
