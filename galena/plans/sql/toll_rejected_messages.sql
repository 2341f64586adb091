WITH p AS (
  SELECT msg_offset, value, string_split(coalesce(value, ''), ',') AS f FROM toll_messages
), r AS (
  SELECT msg_offset, value, len(f) = 4 AS four,
         CASE WHEN len(f) = 4 AND regexp_full_match(regexp_replace(trim(f[1]), ' +', ' ', 'g'),
                   '\S+ [A-Z][a-z]{2} [0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} [0-9]{4}')
              THEN try_strptime(substr(regexp_replace(trim(f[1]), ' +', ' ', 'g'),
                   strpos(regexp_replace(trim(f[1]), ' +', ' ', 'g'), ' ') + 1), '%b %d %H:%M:%S %Y') END AS ts,
         CASE WHEN len(f) = 4 AND regexp_full_match(trim(f[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2]) AS INTEGER) END AS vehicle_id,
         CASE WHEN len(f) = 4 AND regexp_full_match(trim(f[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[4]) AS INTEGER) END AS plaza_id
  FROM p
)
SELECT msg_offset, value,
       CASE WHEN NOT four THEN 'field count' WHEN ts IS NULL THEN 'bad date' ELSE 'bad number' END AS reason
FROM r WHERE NOT four OR ts IS NULL OR vehicle_id IS NULL OR plaza_id IS NULL
