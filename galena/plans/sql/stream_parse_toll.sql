WITH p AS (
  SELECT msg_offset, string_split(coalesce(value, ''), ',') AS f FROM toll_messages
), q AS (
  SELECT msg_offset, f,
         regexp_replace(trim(f[1]), ' +', ' ', 'g') AS c
  FROM p WHERE len(f) = 4
), r AS (
  SELECT msg_offset,
         CASE WHEN regexp_full_match(c, '\S+ [A-Z][a-z]{2} [0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} [0-9]{4}')
              THEN try_strptime(substr(c, strpos(c, ' ') + 1), '%b %d %H:%M:%S %Y') END AS ts,
         CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2]) AS INTEGER) END AS vehicle_id,
         f[3] AS vehicle_type,
         CASE WHEN regexp_full_match(trim(f[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[4]) AS INTEGER) END AS plaza_id
  FROM q
)
SELECT msg_offset, ts, vehicle_id, vehicle_type, plaza_id FROM r
WHERE ts IS NOT NULL AND vehicle_id IS NOT NULL AND plaza_id IS NOT NULL
