SELECT product_category_id,
       row_number() OVER (PARTITION BY product_category_id ORDER BY gross_profit DESC, product_id)::INT AS profit_rank,
       product_id, p.product_name, total_revenue, gross_profit
FROM $gold_product_performance
JOIN $silver_product p USING (product_id)
WHERE gross_profit IS NOT NULL
QUALIFY profit_rank <= 10
