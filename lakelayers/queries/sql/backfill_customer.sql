SELECT customer_id, title, first_name, middle_name, last_name, email_address, phone, company_name, full_name,
       modified_date, TIMESTAMP '2025-01-02 09:00:00' AS _loaded_at
FROM $silver_customer
