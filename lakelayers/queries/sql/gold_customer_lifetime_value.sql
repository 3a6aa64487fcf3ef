WITH scored AS (
    SELECT customer_id, count(DISTINCT sales_order_id) AS order_count, round(sum(line_total), 2) AS total_revenue,
           round(((sum(total_due) * 1000000)::HUGEINT // count(total_due)) * 0.000001, 2) AS avg_order_value,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           (DATE '2025-01-01' - last_order_date)::INT AS days_since_last_order,
           (last_order_date - first_order_date)::INT AS customer_tenure_days,
           count(DISTINCT date_trunc('month', order_date)) AS active_months,
           ntile(5) OVER (ORDER BY days_since_last_order DESC NULLS LAST, customer_id) AS r,
           ntile(5) OVER (ORDER BY order_count DESC, customer_id) AS f,
           ntile(5) OVER (ORDER BY sum(line_total) DESC NULLS LAST, customer_id) AS m
    FROM $silver_salesorder
    GROUP BY customer_id
)
SELECT *
FROM (SELECT customer_id, full_name, email_address, company_name FROM $silver_customer)
JOIN $segments_of_scores USING (customer_id)
