WITH r AS (
  SELECT TRY_CAST(request_date AS DATE) AS effective_date, body
  FROM fx_responses
  WHERE regexp_full_match(request_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND json_valid(body)
), e AS (
  SELECT effective_date, json_extract_string(body, '$.base') AS base,
         unnest(json_keys(body, '$.rates')) AS k, body
  FROM r WHERE json_extract_string(body, '$.base') <> ''
), v AS (
  SELECT effective_date, base, k, json_extract_string(body, '$.rates."' || k || '"') AS raw FROM e
)
SELECT base AS from_currency, k AS to_currency, TRY_CAST(trim(raw) AS DOUBLE) AS exchange_rate, effective_date
FROM v
WHERE effective_date IS NOT NULL AND regexp_full_match(trim(raw), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
