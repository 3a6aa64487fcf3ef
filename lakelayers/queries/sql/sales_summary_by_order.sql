WITH per_order AS (
    SELECT sales_order_id, order_date, tax_amt, freight, total_due AS due, sum(line_total) AS revenue
    FROM $silver_salesorder
    GROUP BY ALL
)
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS total_orders, round(sum(revenue), 2) AS total_revenue,
       round(sum(tax_amt), 2) AS total_tax, round(sum(freight), 2) AS total_freight, round(sum(due), 2) AS total_due,
       round(((sum(due) * 1000000)::HUGEINT // count(due)) * 0.000001, 2) AS avg_order_value
FROM per_order
GROUP BY 1
