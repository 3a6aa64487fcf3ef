-- Moving the day of scoring shifts every recency alike, so only the rows need cutting off.
WITH earlier AS (
    WITH raw_salesorderheader AS (FROM raw_salesorderheader WHERE ingest_date <= DATE '2024-10-01'),
    raw_salesorderdetail AS (FROM raw_salesorderdetail WHERE ingest_date <= DATE '2024-10-01'),
    raw_customer AS (FROM raw_customer WHERE ingest_date <= DATE '2024-10-01')
    FROM $gold_customer_lifetime_value
)
SELECT ifnull(earlier.customer_segment, 'None') AS segment_before,
       ifnull(later.customer_segment, 'None') AS segment_after, count(*) AS customers
FROM earlier
FULL JOIN $gold_customer_lifetime_value later USING (customer_id)
GROUP BY 1, 2
