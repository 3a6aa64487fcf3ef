SELECT product_id, sum(order_qty)::BIGINT AS total_units_sold, sum(line_total) AS total_revenue,
       count(DISTINCT sales_order_id) AS total_orders, min(order_date) AS first_sale_date,
       max(order_date) AS last_sale_date,
       product_id IN (SELECT product_id FROM $silver_salesorder_changes WHERE product_id IS NOT NULL) AS touched
FROM $silver_salesorder
WHERE product_id IS NOT NULL
GROUP BY product_id
