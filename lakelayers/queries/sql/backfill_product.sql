SELECT product_id, trim(product_name, ' ') AS product_name, trim(product_number, ' ') AS product_number,
       nullif(trim(color, ' '), '') AS color, standard_cost, list_price,
       nullif(trim(product_size, ' '), '') AS product_size, weight, product_category_id, product_model_id,
       sell_start_date::DATE AS sell_start_date, sell_end_date::DATE AS sell_end_date,
       discontinued_date::DATE AS discontinued_date, modified_date, TIMESTAMP '2025-01-02 09:00:00' AS _loaded_at
FROM $newest_product
