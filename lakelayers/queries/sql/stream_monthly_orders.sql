SELECT strftime(order_date, '%Y-%m') AS order_month, order_status, count(*) AS total_orders,
       count(*) FILTER (online_order_flag) AS online_orders, sum(ifnull(total_due, 0)) AS total_due
FROM $newest_salesorderheader
WHERE customer_id IS NOT NULL
GROUP BY 1, 2
