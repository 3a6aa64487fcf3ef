SELECT sales_order_id, count(*) AS line_count, any_value(sub_total) - sum(line_total) AS sub_total_gap,
       any_value(total_due - sub_total - tax_amt - freight)::DECIMAL(38, 6) AS total_due_gap,
       count(*) FILTER (abs(line_total - unit_price * order_qty * (1 - unit_price_discount)) > 0.01) AS wrong_lines
FROM $silver_salesorder
GROUP BY 1
HAVING ifnull(abs(sub_total_gap) > 0.01, true) OR ifnull(abs(total_due_gap) > 0.01, true) OR wrong_lines > 0
