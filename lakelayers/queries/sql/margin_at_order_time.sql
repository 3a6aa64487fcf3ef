SELECT sales_order_detail_id, s.product_id, order_date, valid_from AS cost_valid_from, standard_cost,
       line_total - standard_cost * order_qty AS line_profit
FROM $silver_salesorder s
LEFT JOIN $product_snapshot p ON p.product_id = if(order_date IS NULL, NULL, s.product_id)
QUALIFY row_number() OVER (
    PARTITION BY sales_order_detail_id
    ORDER BY if(valid_from <= order_date, valid_from, NULL) DESC NULLS LAST, valid_from) = 1
