SELECT MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
       (12 * (year(MAX(order_date)) - year(MIN(order_date)))
          + month(MAX(order_date)) - month(MIN(order_date)))::INTEGER AS order_range_months
FROM fact_sales
