SELECT date_trunc('month', modified_date)::DATE AS modified_month, count(*) AS row_count,
       count(DISTINCT sales_order_id) AS total_orders, sum(line_total) AS total_amount
FROM $silver_salesorder
GROUP BY 1
