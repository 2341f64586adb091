WITH j AS (
  SELECT d.continent, d.location, d.date, d.population,
         CASE WHEN regexp_full_match(trim(v.new_vaccinations), '[+-]?[0-9]+') THEN TRY_CAST(trim(v.new_vaccinations) AS BIGINT) END AS new_vaccinations
  FROM covid_deaths d JOIN covid_vaccinations v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL
)
SELECT continent, location, date, population, new_vaccinations,
       (SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date))::BIGINT AS rolling_people_vaccinated
FROM j
