WITH active AS (
  SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS month FROM fact_sales WHERE order_date IS NOT NULL
), cohorts AS (
  SELECT *, MIN(month) OVER (PARTITION BY customer_key) AS cohort_month FROM active
), sizes AS (
  SELECT cohort_month, COUNT(DISTINCT customer_key) AS cohort_customers FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, COUNT(*) AS active_customers,
       cohort_customers, 100::DOUBLE * COUNT(*) / cohort_customers AS active_pct
FROM cohorts JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_customers
