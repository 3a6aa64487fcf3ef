SELECT customer_id, name_style, trim(title, ' ') AS title, trim(first_name, ' ') AS first_name,
       trim(middle_name, ' ') AS middle_name, trim(last_name, ' ') AS last_name, trim(suffix, ' ') AS suffix,
       trim(company_name, ' ') AS company_name, trim(sales_person, ' ') AS sales_person,
       lower(trim(email_address, ' ')) AS email_address, trim(phone, ' ') AS phone,
       concat_ws(' ', nullif(trim(first_name, ' '), ''), nullif(trim(middle_name, ' '), ''),
                 nullif(trim(last_name, ' '), '')) AS full_name,
       modified_date, TIMESTAMP '2025-01-01 02:00:00' AS _loaded_at
FROM $newest_customer
