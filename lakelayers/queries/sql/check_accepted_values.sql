SELECT 'raw_salesorderheader' AS table_name, 'order_status' AS column_name, order_status::TEXT AS bad_value,
       count(*) AS row_count
FROM raw_salesorderheader WHERE order_status NOT BETWEEN 1 AND 6 GROUP BY 3
UNION ALL
SELECT 'raw_salesorderheader', 'ship_method', ship_method, count(*)
FROM raw_salesorderheader WHERE ship_method NOT IN ('Road', 'Parcel', 'Air', 'Pickup') GROUP BY 3
UNION ALL
SELECT 'raw_customeraddress', 'address_type', address_type, count(*)
FROM raw_customeraddress WHERE address_type NOT IN ('Billing', 'Shipping') GROUP BY 3
