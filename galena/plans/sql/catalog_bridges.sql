WITH t AS (
  SELECT trim(coalesce(show_id, '')) AS show_id, trim(coalesce(type, '')) AS type,
         trim(coalesce(title, '')) AS title,
         coalesce(director, '') AS director, coalesce(cast_member, '') AS cast_member,
         coalesce(country, '') AS country, coalesce(listed_in, '') AS listed_in,
         trim(coalesce(release_year, '')) AS release_year, trim(coalesce(duration, '')) AS duration
  FROM catalog_titles
), a AS (
  SELECT * FROM t WHERE regexp_full_match(release_year, '[+-]?[0-9]+') AND TRY_CAST(release_year AS INTEGER) IS NOT NULL
), items AS (
  SELECT 'director' AS entity, show_id, trim(unnest(string_split(director, ','))) AS name FROM a
  UNION ALL SELECT 'cast_member', show_id, trim(unnest(string_split(cast_member, ','))) FROM a
  UNION ALL SELECT 'country', show_id, trim(unnest(string_split(country, ','))) FROM a
  UNION ALL SELECT 'genre', show_id, trim(unnest(string_split(listed_in, ','))) FROM a
), names AS (
  SELECT entity, show_id, name, lower(strip_accents(name)) AS k FROM items WHERE name <> ''
), dims AS (
  SELECT entity, (ROW_NUMBER() OVER (PARTITION BY entity ORDER BY entity_name))::INTEGER AS entity_id, entity_name, k
  FROM (SELECT entity, k, MIN(name) AS entity_name FROM names GROUP BY entity, k)
), bridges AS (
  SELECT DISTINCT n.entity, n.show_id, d.entity_id, d.entity_name
  FROM names n JOIN dims d ON n.entity = d.entity AND n.k = d.k
)
SELECT entity, show_id, entity_id, entity_name FROM bridges
