WITH products AS (
    SELECT product_id, rank() OVER (ORDER BY product_id) AS product_sk FROM $product_snapshot WHERE valid_to IS NULL
)
SELECT sales_order_detail_id, sales_order_id, order_date::DATE AS order_date, h.customer_id, customer_sk, product_id,
       product_sk, order_qty::INT AS order_qty, line_total
FROM $newest_salesorderdetail
LEFT JOIN $newest_salesorderheader h USING (sales_order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN $dim_customer c ON c.customer_id = h.customer_id AND c.address_id = h.ship_to_address_id
