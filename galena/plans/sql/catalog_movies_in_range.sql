WITH a AS (
  SELECT DISTINCT trim(coalesce(show_id, '')) AS show_id, trim(coalesce(type, '')) AS type,
         TRY_CAST(trim(coalesce(release_year, '')) AS INTEGER) AS release_year
  FROM catalog_titles
  WHERE regexp_full_match(trim(coalesce(release_year, '')), '[+-]?[0-9]+')
)
SELECT COUNT(DISTINCT show_id) AS movie_count FROM a
WHERE type = 'Movie' AND release_year BETWEEN 1991 AND 2000
