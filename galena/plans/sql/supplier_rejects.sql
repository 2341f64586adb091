SELECT supplier_id, supplier_name, contact_name, phone,
       CASE WHEN NOT regexp_full_match(trim(supplier_id, ' '), '[+-]?[0-9]+')
                 OR TRY_CAST(trim(supplier_id, ' ') AS INTEGER) IS NULL
            THEN 'supplier_id is not an integer' ELSE 'phone longer than 25' END AS reason
FROM fin_suppliers
WHERE NOT (regexp_full_match(trim(supplier_id, ' '), '[+-]?[0-9]+')
           AND TRY_CAST(trim(supplier_id, ' ') AS INTEGER) IS NOT NULL)
   OR (phone IS NOT NULL AND length(phone) > 25)
