WITH latest AS (
  SELECT * FROM fx_responses
  QUALIFY ROW_NUMBER() OVER (PARTITION BY request_date ORDER BY fetched_at DESC, http_status DESC, body DESC NULLS LAST) = 1
), r AS (
  SELECT TRY_CAST(request_date AS DATE) AS effective_date, body FROM latest
  WHERE regexp_full_match(request_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND json_valid(body)
), e AS (
  SELECT effective_date, json_extract_string(body, '$.base') AS base,
         unnest(json_keys(body, '$.rates')) AS k, body
  FROM r WHERE json_extract_string(body, '$.base') <> ''
), v AS (
  SELECT effective_date, base, k, json_extract_string(body, '$.rates."' || k || '"') AS raw FROM e
), rates AS (
  SELECT k AS from_currency, effective_date, 1.0 / TRY_CAST(trim(raw) AS DOUBLE) AS exchange_rate FROM v
  WHERE effective_date IS NOT NULL AND regexp_full_match(trim(raw), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND TRY_CAST(trim(raw) AS DOUBLE) <> 0
), sup AS (
  SELECT TRY_CAST(trim(supplier_id, ' ') AS INTEGER) AS sid, supplier_name AS sname, contact_name, phone AS sphone
  FROM fin_suppliers
  WHERE regexp_full_match(trim(supplier_id, ' '), '[+-]?[0-9]+')
    AND TRY_CAST(trim(supplier_id, ' ') AS INTEGER) IS NOT NULL AND (phone IS NULL OR length(phone) <= 25)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY supplier_name ORDER BY sid) = 1
), enriched AS (
  SELECT t.transaction_id, t.customer_id, t.supplier_name, t.transaction_date, t.amount, t.currency,
         c.customer_name, c.email AS customer_email, c.phone AS customer_phone,
         t.amount::DOUBLE * coalesce(r.exchange_rate, 1.0) AS amount_usd,
         r.exchange_rate IS NULL AS rate_missing,
         s.contact_name AS supplier_contact_name, s.sphone AS supplier_phone,
         coalesce(r.exchange_rate, 1.0) AS exchange_rate
  FROM fin_transactions t JOIN fin_customers c ON t.customer_id = c.customer_id
  LEFT JOIN rates r ON t.currency = r.from_currency AND t.transaction_date = r.effective_date
  LEFT JOIN sup s ON t.supplier_name = s.sname
)
SELECT transaction_id, customer_id, supplier_name, transaction_date, amount, currency, customer_name,
       customer_email, customer_phone, amount_usd, rate_missing, supplier_contact_name, supplier_phone
FROM enriched
