SELECT TRY_CAST(trim(supplier_id, ' ') AS INTEGER) AS supplier_id, supplier_name, contact_name, phone
FROM fin_suppliers
WHERE regexp_full_match(trim(supplier_id, ' '), '[+-]?[0-9]+')
  AND TRY_CAST(trim(supplier_id, ' ') AS INTEGER) IS NOT NULL
  AND (phone IS NULL OR length(phone) <= 25)
