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
  SELECT effective_date, k, json_extract_string(body, '$.rates."' || k || '"') AS raw FROM e
), given AS (
  SELECT k AS to_currency, effective_date, TRY_CAST(trim(raw) AS DOUBLE) AS rate FROM v
  WHERE effective_date IS NOT NULL AND regexp_full_match(trim(raw), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND TRY_CAST(trim(raw) AS DOUBLE) <> 0
), newest AS (
  SELECT to_currency, rate FROM given
  QUALIFY ROW_NUMBER() OVER (PARTITION BY to_currency ORDER BY effective_date DESC, rate DESC) = 1
)
SELECT t.transaction_id, t.customer_id, t.supplier_name, t.transaction_date, t.amount, t.currency,
       coalesce(n.rate, 1.0) AS exchange_rate, n.rate IS NULL AS rate_missing,
       t.amount::DOUBLE * coalesce(n.rate, 1.0) AS amount_usd
FROM fin_transactions t LEFT JOIN newest n ON t.currency = n.to_currency
