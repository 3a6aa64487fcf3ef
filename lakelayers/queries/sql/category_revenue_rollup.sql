SELECT ancestor AS product_category_id, count(DISTINCT category) AS category_count,
       count(DISTINCT p.product_id) AS product_count, count(DISTINCT sales_order_id) AS total_orders,
       ifnull(sum(line_total), 0) AS total_revenue
FROM $category_ancestors
LEFT JOIN $silver_product p ON p.product_category_id = category
LEFT JOIN $silver_salesorder s ON s.product_id = p.product_id
WHERE ancestor IN (SELECT product_category_id FROM raw_productcategory)
GROUP BY ancestor
