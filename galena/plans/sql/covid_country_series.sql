SELECT location, date, total_cases, new_cases, total_deaths, population
FROM covid_deaths WHERE continent IS NOT NULL
