-- DuckDB divides decimals as doubles, so quotients are taken in whole millionths and rounded from there.
SELECT product_id, product_name, product_number, color, standard_cost, list_price, product_size, weight,
       sell_start_date, sell_end_date, discontinued_date,
       sum(order_qty)::BIGINT AS total_units_sold,
       nullif(count(DISTINCT sales_order_id), 0) AS total_orders,
       round(sum(line_total), 2) AS total_revenue,
       round(((sum(unit_price) * 1000000)::HUGEINT // count(unit_price)) * 0.000001, 2) AS avg_selling_price,
       round(min(unit_price), 2)::DECIMAL(38, 2) AS min_selling_price,
       round(max(unit_price), 2)::DECIMAL(38, 2) AS max_selling_price,
       round(((sum(unit_price_discount) * 100000000)::HUGEINT // count(unit_price_discount)) * 0.000001, 2)
           AS avg_discount_pct,
       round(sum(order_qty * unit_price * unit_price_discount), 2) AS total_discount_amount,
       round(((sum(unit_price - standard_cost) * 10000)::HUGEINT * 100000000
              // nullif((sum(unit_price) * 10000)::HUGEINT, 0)) * 0.000001, 2) AS gross_margin_pct,
       round(sum(line_total) - sum(standard_cost * order_qty), 2) AS gross_profit,
       min(order_date) AS first_sale_date, max(order_date) AS last_sale_date
FROM $silver_product
LEFT JOIN $silver_salesorder USING (product_id)
GROUP BY ALL
