WITH t AS (
  SELECT trim(coalesce(show_id, '')) AS show_id, trim(coalesce(type, '')) AS type,
         trim(coalesce(title, '')) AS title, trim(coalesce(date_added, '')) AS date_added,
         trim(coalesce(release_year, '')) AS release_year, trim(coalesce(rating, '')) AS rating,
         trim(coalesce(duration, '')) AS duration, trim(coalesce(description, '')) AS description
  FROM catalog_titles
), a AS (
  SELECT * FROM t WHERE regexp_full_match(release_year, '[+-]?[0-9]+') AND TRY_CAST(release_year AS INTEGER) IS NOT NULL
), p AS (
  SELECT show_id, type, title,
         CASE WHEN regexp_full_match(date_added, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN strftime(TRY_CAST(date_added AS DATE), '%d') END AS date_added_day,
         CASE WHEN regexp_full_match(date_added, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN year(TRY_CAST(date_added AS DATE))::INTEGER END AS date_added_year,
         TRY_CAST(release_year AS INTEGER) AS release_year, rating,
         CASE WHEN type = 'Movie' THEN TRY_CAST(regexp_extract(duration, '([0-9]+)', 1) AS INTEGER) END AS duration,
         CASE WHEN type = 'TV Show' THEN TRY_CAST(regexp_extract(duration, '([0-9]+)', 1) AS INTEGER) END AS seasons,
         description
  FROM a
)
SELECT * FROM p QUALIFY ROW_NUMBER() OVER (PARTITION BY show_id ORDER BY
  type DESC, title DESC, date_added_day DESC NULLS LAST, date_added_year DESC NULLS LAST, release_year DESC,
  rating DESC, duration DESC NULLS LAST, seasons DESC NULLS LAST, description DESC) = 1
