SELECT row_number() OVER (ORDER BY product_id) AS product_sk, product_name, standard_cost, list_price, product_size,
       weight, model_name AS model, catalog_description AS description, sell_start_date, sell_end_date,
       discontinued_date
FROM $product_snapshot p
LEFT JOIN $productmodel_snapshot m ON m.product_model_id = p.product_model_id AND m.valid_to IS NULL
WHERE p.valid_to IS NULL
