WITH lines AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS joined FROM $silver_salesorder
    WHERE order_date IS NOT NULL
),
cells AS (
    SELECT strftime(joined, '%Y-%m') AS cohort_month, date_diff('month', joined, order_date)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers, sum(ifnull(line_total, 0)) AS revenue
    FROM lines
    GROUP BY 1, 2
)
SELECT cohort_month, months_since, max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size,
       active_customers, revenue,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue
FROM cells
