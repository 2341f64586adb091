WITH placed AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY delivery_id, file_name ORDER BY line_number) AS line_position
  FROM toll_file_lines
), records AS (
  SELECT delivery_id, line_position,
         string_split(MAX(line) FILTER (file_name = 'vehicle-data.csv'), ',') AS v,
         string_split(MAX(line) FILTER (file_name = 'tollplaza-data.tsv'), chr(9)) AS p,
         MAX(line) FILTER (file_name = 'payment-data.txt') AS pay
  FROM placed WHERE file_name IN ('vehicle-data.csv', 'tollplaza-data.tsv', 'payment-data.txt')
  GROUP BY delivery_id, line_position
)
SELECT delivery_id, line_position, NULLIF(v[1], '') AS row_id, NULLIF(v[2], '') AS event_time,
       NULLIF(v[3], '') AS vehicle_number,
       NULLIF(translate(v[4], 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS vehicle_type,
       NULLIF(p[5], '') AS axles, NULLIF(p[6], '') AS plaza_id, NULLIF(p[7], '') AS plaza_code,
       NULLIF(substr(pay, 59, 3), '') AS payment_code, NULLIF(substr(pay, 63, 5), '') AS vehicle_code
FROM records
