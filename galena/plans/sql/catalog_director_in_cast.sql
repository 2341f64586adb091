WITH t AS (
  SELECT trim(coalesce(show_id, '')) AS show_id, trim(coalesce(type, '')) AS type,
         trim(coalesce(title, '')) AS title,
         coalesce(director, '') AS director, coalesce(cast_member, '') AS cast_member,
         coalesce(country, '') AS country, coalesce(listed_in, '') AS listed_in,
         trim(coalesce(release_year, '')) AS release_year, trim(coalesce(duration, '')) AS duration,
         date_added, rating, description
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
, p AS (
  SELECT show_id, type, title,
         CASE WHEN regexp_full_match(trim(coalesce(date_added, '')), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN strftime(TRY_CAST(trim(date_added) AS DATE), '%d') END AS date_added_day,
         CASE WHEN regexp_full_match(trim(coalesce(date_added, '')), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN year(TRY_CAST(trim(date_added) AS DATE))::INTEGER END AS date_added_year,
         TRY_CAST(release_year AS INTEGER) AS release_year, trim(coalesce(rating, '')) AS rating,
         CASE WHEN type = 'Movie' THEN TRY_CAST(regexp_extract(duration, '([0-9]+)', 1) AS INTEGER) END AS duration,
         CASE WHEN type = 'TV Show' THEN TRY_CAST(regexp_extract(duration, '([0-9]+)', 1) AS INTEGER) END AS seasons,
         trim(coalesce(description, '')) AS description
  FROM a
), shows AS (
  SELECT * FROM p QUALIFY ROW_NUMBER() OVER (PARTITION BY show_id ORDER BY
    type DESC, title DESC, date_added_day DESC NULLS LAST, date_added_year DESC NULLS LAST, release_year DESC,
    rating DESC, duration DESC NULLS LAST, seasons DESC NULLS LAST, description DESC) = 1
), movies AS (
  SELECT show_id, title FROM shows WHERE type = 'Movie'
), hits AS (
  SELECT DISTINCT m.title, d.entity_name AS director
  FROM movies m JOIN bridges d ON d.show_id = m.show_id AND d.entity = 'director'
  JOIN bridges c ON c.show_id = m.show_id AND c.entity = 'cast_member'
   AND lower(strip_accents(c.entity_name)) = lower(strip_accents(d.entity_name))
)
SELECT title, string_agg(director, ',' ORDER BY director) AS director_who_is_also_cast FROM hits GROUP BY title
