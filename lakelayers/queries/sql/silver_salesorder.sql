SELECT sales_order_detail_id, sales_order_id, trim(sales_order_number, ' ') AS sales_order_number, customer_id,
       order_date::DATE AS order_date, due_date::DATE AS due_date, ship_date::DATE AS ship_date, order_status,
       online_order_flag, nullif(trim(purchase_order_number, ' '), '') AS purchase_order_number,
       nullif(trim(account_number, ' '), '') AS account_number, ship_to_address_id, bill_to_address_id,
       trim(ship_method, ' ') AS ship_method, sub_total, tax_amt, freight, total_due,
       nullif(trim(order_comment, ' '), '') AS order_comment, product_id, order_qty::INT AS order_qty, unit_price,
       unit_price_discount, line_total, h.modified_date, TIMESTAMP '2025-01-01 02:00:00' AS _loaded_at
FROM $newest_salesorderdetail l
JOIN $newest_salesorderheader h USING (sales_order_id)
WHERE customer_id IS NOT NULL
