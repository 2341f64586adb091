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
), flat AS (
  SELECT base, k, TRY_CAST(trim(raw) AS DOUBLE) AS rate, effective_date FROM v
  WHERE effective_date IS NOT NULL AND regexp_full_match(trim(raw), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT k AS from_currency, base AS to_currency, 1.0 / rate AS exchange_rate, effective_date
FROM flat WHERE rate <> 0
