-- The two names shadow the landed tables for the query below.
WITH raw_salesorderheader AS (FROM raw_salesorderheader WHERE ingest_date <= DATE '$last_load'),
raw_salesorderdetail AS (FROM raw_salesorderdetail WHERE ingest_date <= DATE '$last_load')
SELECT * FROM $silver_salesorder
