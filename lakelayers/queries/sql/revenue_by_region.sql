SELECT strftime(order_date, '%Y-%m') AS order_month, nullif(trim(country_region, ' '), '') AS country_region,
       nullif(trim(state_province, ' '), '') AS state_province, count(DISTINCT sales_order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, sum(line_total) AS total_revenue
FROM $silver_salesorder
LEFT JOIN $address_snapshot ON address_id = ship_to_address_id AND valid_to IS NULL
GROUP BY 1, 2, 3
