WITH d AS (
  SELECT location, date, total_cases,
         CASE WHEN regexp_full_match(trim(total_deaths), '[+-]?[0-9]+') THEN TRY_CAST(trim(total_deaths) AS BIGINT) END::DOUBLE AS total_deaths
  FROM covid_deaths WHERE continent IS NOT NULL AND location ILIKE '%ia%'
)
SELECT location, date, total_cases, total_deaths,
       total_deaths / NULLIF(total_cases, 0) * 100 AS death_percentage
FROM d
