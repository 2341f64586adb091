WITH titles AS (
  SELECT 1 AS delivery, * FROM catalog_titles
  UNION ALL BY NAME SELECT 2 AS delivery, * FROM catalog_titles_next
), accepted AS (
  SELECT * FROM titles
  WHERE regexp_full_match(trim(release_year), '[+-]?[0-9]+') AND TRY_CAST(trim(release_year) AS INTEGER) IS NOT NULL
), items AS (
  SELECT delivery, 'director' AS entity, trim(unnest(string_split(director, ','))) AS name FROM accepted
  UNION ALL SELECT delivery, 'cast_member', trim(unnest(string_split(cast_member, ','))) FROM accepted
  UNION ALL SELECT delivery, 'country', trim(unnest(string_split(country, ','))) FROM accepted
  UNION ALL SELECT delivery, 'genre', trim(unnest(string_split(listed_in, ','))) FROM accepted
), spelled AS (
  SELECT entity, lower(strip_accents(name)) AS k, delivery, MIN(name) AS entity_name
  FROM items WHERE name <> '' GROUP BY ALL
), first_seen AS (
  SELECT entity, k, MIN(delivery) AS delivery, arg_min(entity_name, delivery) AS entity_name
  FROM spelled GROUP BY entity, k
)
SELECT entity, (ROW_NUMBER() OVER (PARTITION BY entity ORDER BY delivery, entity_name))::INTEGER AS entity_id,
       entity_name, delivery = 2 AS is_new
FROM first_seen
