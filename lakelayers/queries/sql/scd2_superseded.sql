WITH versions AS $customer_snapshot
SELECT a.customer_id, a.valid_from, a.valid_to,
       if(b.customer_id IS NULL, 'deleted', 'changed') AS closed_by,
       if(b.customer_id IS NULL, NULL, concat_ws(',',
           if(a.name_style IS DISTINCT FROM b.name_style, 'name_style', NULL),
           if(a.title IS DISTINCT FROM b.title, 'title', NULL),
           if(a.first_name IS DISTINCT FROM b.first_name, 'first_name', NULL),
           if(a.middle_name IS DISTINCT FROM b.middle_name, 'middle_name', NULL),
           if(a.last_name IS DISTINCT FROM b.last_name, 'last_name', NULL),
           if(a.suffix IS DISTINCT FROM b.suffix, 'suffix', NULL),
           if(a.company_name IS DISTINCT FROM b.company_name, 'company_name', NULL),
           if(a.sales_person IS DISTINCT FROM b.sales_person, 'sales_person', NULL),
           if(a.email_address IS DISTINCT FROM b.email_address, 'email_address', NULL),
           if(a.phone IS DISTINCT FROM b.phone, 'phone', NULL),
           if(a.password_hash IS DISTINCT FROM b.password_hash, 'password_hash', NULL),
           if(a.password_salt IS DISTINCT FROM b.password_salt, 'password_salt', NULL))) AS changed_columns,
       if(b.customer_id IS NULL,
          (SELECT min(valid_from) FROM versions c WHERE c.customer_id = a.customer_id AND c.valid_from > a.valid_from),
          NULL) AS returned_at
FROM versions a
LEFT JOIN versions b ON b.customer_id = a.customer_id AND b.valid_from = a.valid_to
WHERE a.valid_to IS NOT NULL
