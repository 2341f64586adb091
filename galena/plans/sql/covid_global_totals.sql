WITH t AS (
  SELECT SUM(new_cases) AS total_cases,
         SUM(CASE WHEN regexp_full_match(trim(new_deaths), '[+-]?[0-9]+') THEN TRY_CAST(trim(new_deaths) AS BIGINT) END)::BIGINT AS total_deaths
  FROM covid_deaths WHERE continent IS NOT NULL
)
SELECT total_cases, total_deaths, total_deaths::DOUBLE / NULLIF(total_cases, 0) * 100 AS death_percentage FROM t
