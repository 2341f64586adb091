WITH fetched AS (
  SELECT *, fetched_at = MIN(fetched_at) OVER d AS is_first, fetched_at = MAX(fetched_at) OVER d AS is_last
  FROM fx_responses WINDOW d AS (PARTITION BY request_date)
), r AS (
  SELECT TRY_CAST(request_date AS DATE) AS effective_date, body, is_first, is_last FROM fetched
  WHERE regexp_full_match(request_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND json_valid(body)
    AND json_extract_string(body, '$.base') <> ''
), v AS (
  SELECT effective_date, is_first, is_last, k, trim(json_extract_string(body, '$.rates."' || k || '"')) AS raw
  FROM (SELECT *, unnest(json_keys(body, '$.rates')) AS k FROM r)
), rates AS (
  SELECT k AS currency, effective_date, MAX(1.0 / raw::DOUBLE) FILTER (is_first) AS before,
         MAX(1.0 / raw::DOUBLE) FILTER (is_last) AS after
  FROM v WHERE effective_date IS NOT NULL AND TRY_CAST(raw AS DOUBLE) <> 0 AND regexp_full_match(raw, '[-+0-9.eE]+')
  GROUP BY k, effective_date
)
SELECT transaction_id, transaction_date, t.currency, amount, coalesce(before, 1.0) AS rate_before,
       coalesce(after, 1.0) AS rate_after, amount::DOUBLE * coalesce(before, 1.0) AS amount_usd_before,
       amount::DOUBLE * coalesce(after, 1.0) AS amount_usd_after
FROM fin_transactions t JOIN rates r ON t.currency = r.currency AND t.transaction_date = r.effective_date
WHERE before IS DISTINCT FROM after
