WITH fetched AS (
  SELECT request_date, body, row_number() OVER (PARTITION BY request_date ORDER BY fetched_at) = 1 AS early,
         row_number() OVER (PARTITION BY request_date ORDER BY fetched_at DESC) = 1 AS late
  FROM (SELECT DISTINCT * FROM fx_responses)
), quoted AS (
  SELECT TRY_CAST(request_date AS DATE) AS day, early, late, q.key AS currency,
         TRY_CAST(trim(q.value ->> '$') AS DOUBLE) AS rate
  FROM fetched, json_each(CASE WHEN json_valid(body) THEN body END, '$.rates') q
  WHERE json_extract_string(body, '$.base') <> ''
), days AS (
  SELECT day, currency, MAX(1 / rate) FILTER (early) AS first_rate, MAX(1 / rate) FILTER (late) AS last_rate
  FROM quoted WHERE rate <> 0 AND day IS NOT NULL GROUP BY ALL
), tried AS (
  SELECT t.*, CASE WHEN t.currency = 'USD' THEN 1.0 ELSE first_rate END AS r1,
         CASE WHEN t.currency = 'USD' THEN 1.0 ELSE last_rate END AS r2,
         CASE WHEN t.customer_id IS NULL OR t.customer_id NOT IN (SELECT customer_id FROM fin_customers) THEN 'unknown customer'
              WHEN amount IS NULL THEN 'no amount' WHEN transaction_date IS NULL THEN 'no date' END AS flaw
  FROM fin_transactions t LEFT JOIN days d ON t.currency = d.currency AND t.transaction_date = d.day
)
SELECT transaction_id, customer_id, supplier_name, transaction_date, amount, currency,
       CASE WHEN flaw IS NULL THEN amount::DOUBLE * coalesce(r1, r2) END AS amount_usd,
       coalesce(flaw, CASE WHEN coalesce(r1, r2) IS NULL THEN 'no rate' END) AS reason,
       CASE WHEN flaw IS NULL AND r1 IS NOT NULL THEN 1 ELSE 2 END AS run
FROM tried
