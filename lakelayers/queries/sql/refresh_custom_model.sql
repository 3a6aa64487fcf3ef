WITH shipping AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month, ship_method, count(*) AS total_orders,
           count(*) FILTER (ship_date > due_date) AS late_orders, sum(freight) AS total_freight
    FROM (SELECT DISTINCT ON (sales_order_id) * FROM $silver_salesorder)
    GROUP BY 1, 2
)
SELECT *, (SELECT count(*) FROM shipping WHERE order_month IS NULL) AS null_month_failures,
       (SELECT count(DISTINCT ship_method) FROM shipping WHERE ship_method NOT IN ('Road', 'Parcel', 'Air', 'Pickup'))
       AS ship_method_failures
FROM shipping
