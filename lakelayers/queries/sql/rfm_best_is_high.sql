WITH scored AS (
    SELECT customer_id,
           ntile(5) OVER (ORDER BY max(order_date) NULLS FIRST, customer_id) AS r,
           ntile(5) OVER (ORDER BY count(DISTINCT sales_order_id), customer_id) AS f,
           ntile(5) OVER (ORDER BY sum(line_total) NULLS FIRST, customer_id) AS m
    FROM $silver_salesorder
    GROUP BY customer_id
)
SELECT * FROM $segments_of_scores
WHERE customer_id IN (SELECT customer_id FROM raw_customer)
