SELECT continent,
       MAX(CASE WHEN regexp_full_match(trim(total_deaths), '[+-]?[0-9]+') THEN TRY_CAST(trim(total_deaths) AS BIGINT) END) AS total_death_count
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY continent
