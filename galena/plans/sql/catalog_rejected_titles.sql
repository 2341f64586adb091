WITH t AS (
  SELECT trim(coalesce(show_id, '')) AS show_id, trim(coalesce(type, '')) AS type,
         trim(coalesce(title, '')) AS title, trim(coalesce(director, '')) AS director,
         trim(coalesce(cast_member, '')) AS cast_member, trim(coalesce(country, '')) AS country,
         trim(coalesce(date_added, '')) AS date_added, trim(coalesce(release_year, '')) AS release_year,
         trim(coalesce(rating, '')) AS rating, trim(coalesce(duration, '')) AS duration,
         trim(coalesce(listed_in, '')) AS listed_in, trim(coalesce(description, '')) AS description
  FROM catalog_titles
)
SELECT *, 'release_year is not an integer' AS reason FROM t
WHERE NOT (regexp_full_match(release_year, '[+-]?[0-9]+') AND TRY_CAST(release_year AS INTEGER) IS NOT NULL)
