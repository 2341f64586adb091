SELECT location, population, MAX(total_cases) AS highest_infection_count,
       MAX(total_cases / NULLIF(population, 0) * 100) AS percent_population_infected
FROM covid_deaths GROUP BY location, population
