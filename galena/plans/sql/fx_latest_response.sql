SELECT request_date, fetched_at, http_status, body FROM fx_responses
QUALIFY ROW_NUMBER() OVER (PARTITION BY request_date ORDER BY fetched_at DESC, http_status DESC, body DESC NULLS LAST) = 1
