"""The dashboard reports as SQL, to be stored as views in a database.

They return the rows of the DataFrame reports in ``galena.plans.warehouse``
under the same names as ``REPORT_VIEWS`` there, without an order. ``{db}``
stands for the database. Sums are taken per fact key before a dimension is
joined; ranks are taken over one row per product name or category.
"""

from __future__ import annotations

from galena.plans.warehouse import AGE_BAND_ELSE, AGE_BANDS, AS_OF


def _months(start: str, end: str) -> str:
    """Calendar months crossed from one date to another."""
    return f"12 * (year({end}) - year({start})) + month({end}) - month({start})"


def _per_key(key: str, column: str) -> str:
    return f"(SELECT {key}, sum({column}) AS total FROM {{db}}.fact_sales GROUP BY {key}) f"


_TODAY = f"DATE '{AS_OF}'"
_AGE_GROUP = f"CASE {' '.join(f"WHEN age < {upper} THEN '{label}'" for upper, label in AGE_BANDS)} ELSE '{AGE_BAND_ELSE}' END"

REPORT_VIEW_SQL = {
    "total_customers_by_country": """
        SELECT country, count(*) AS total_customers FROM {db}.dim_customers GROUP BY country""",
    "total_customers_by_gender": """
        SELECT gender, count(*) AS total_customers FROM {db}.dim_customers GROUP BY gender""",
    "total_products_by_category": """
        SELECT category, count(*) AS total_products FROM {db}.dim_products
        WHERE category <> 'n/a' GROUP BY category""",
    "avg_cost_by_category": """
        SELECT category, int(sum(cost) DIV nullif(count(cost), 0)) AS avg_cost FROM {db}.dim_products
        WHERE category <> 'n/a' GROUP BY category""",
    "total_revenue_by_category": f"""
        SELECT category, sum(total) AS total_revenue
        FROM {_per_key("product_key", "sales_amount")} JOIN {{db}}.dim_products USING (product_key)
        WHERE category <> 'n/a' GROUP BY category""",
    "total_revenue_by_customer": f"""
        SELECT c.customer_key, first_name, last_name, sum(total) AS total_revenue
        FROM {_per_key("customer_key", "sales_amount")}
        LEFT JOIN {{db}}.dim_customers c ON f.customer_key = c.customer_key
        GROUP BY c.customer_key, first_name, last_name""",
    "total_sold_items_by_country": f"""
        SELECT country, sum(total) AS total_sold_items
        FROM {_per_key("customer_key", "quantity")}
        LEFT JOIN {{db}}.dim_customers c ON f.customer_key = c.customer_key
        GROUP BY country""",
    "report_key_metrics": """
        SELECT stack(6, 'Total Sales', sales, 'Total Quantity', items, 'Average Price', price,
                     'Total Orders', orders,
                     'Total Products', (SELECT count(DISTINCT product_name) FROM {db}.dim_products),
                     'Total Customers', (SELECT count(customer_key) FROM {db}.dim_customers)) AS (metric, value)
        FROM (SELECT sum(sales_amount) AS sales, sum(quantity) AS items,
                     sum(price) DIV nullif(count(price), 0) AS price, count(DISTINCT order_number) AS orders
              FROM {db}.fact_sales)""",
    "report_customers": f"""
        WITH history AS (
            SELECT known.customer_key, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
                   count(DISTINCT order_number) AS total_orders, sum(sales_amount) AS total_sales,
                   sum(quantity) AS total_quantity, count(DISTINCT product_key) AS total_products
            FROM {{db}}.fact_sales f
            LEFT JOIN (SELECT customer_key FROM {{db}}.dim_customers) known ON f.customer_key = known.customer_key
            WHERE order_date IS NOT NULL GROUP BY known.customer_key),
        people AS (
            SELECT h.*, customer_number, year({_TODAY}) - year(birthdate) AS age,
                   concat(ifnull(first_name, ''), ' ', ifnull(last_name, '')) AS customer_name,
                   {_months("first_order_date", "last_order_date")} AS lifespan
            FROM history h LEFT JOIN {{db}}.dim_customers c ON h.customer_key = c.customer_key)
        SELECT customer_key, customer_number, customer_name, age, {_AGE_GROUP} AS age_group,
               CASE WHEN lifespan < 12 THEN 'New' WHEN total_sales > 5000 THEN 'VIP' ELSE 'Regular' END
                   AS customer_segment,
               last_order_date, {_months("last_order_date", _TODAY)} AS recency,
               total_orders, total_sales, total_quantity, total_products, lifespan,
               total_sales DIV nullif(total_orders, 0) AS avg_order_value,
               total_sales DIV if(lifespan = 0, 1, lifespan) AS avg_monthly_spend
        FROM people""",
    "report_products": f"""
        WITH history AS (
            SELECT known.product_key, min(order_date) AS first_sale_date, max(order_date) AS last_sale_date,
                   count(DISTINCT order_number) AS total_orders, sum(sales_amount) AS total_sales,
                   sum(quantity) AS total_quantity, count(DISTINCT customer_key) AS total_customers,
                   round(avg(double(sales_amount) / nullif(double(quantity), 0)), 1) AS avg_selling_price
            FROM {{db}}.fact_sales f
            LEFT JOIN (SELECT product_key FROM {{db}}.dim_products) known ON f.product_key = known.product_key
            WHERE order_date IS NOT NULL GROUP BY known.product_key)
        SELECT h.product_key, product_name, category, subcategory, cost, last_sale_date,
               {_months("last_sale_date", _TODAY)} AS recency,
               CASE WHEN total_sales > 50000 THEN 'High-Performer' WHEN total_sales >= 10000 THEN 'Mid-Range'
                    ELSE 'Low-Performer' END AS product_segment,
               {_months("first_sale_date", "last_sale_date")} AS lifespan,
               total_orders, total_sales, total_quantity, total_customers, avg_selling_price,
               total_sales DIV nullif(total_orders, 0) AS avg_order_revenue,
               total_sales DIV if(lifespan = 0, 1, lifespan) AS avg_monthly_revenue
        FROM history h LEFT JOIN {{db}}.dim_products p ON h.product_key = p.product_key""",
    "product_analysis_by_year": """
        WITH yearly AS (
            SELECT year(order_date) AS order_year, product_key, sum(sales_amount) AS yearly_sales
            FROM {db}.fact_sales WHERE order_date IS NOT NULL GROUP BY ALL),
        named AS (
            SELECT yearly.*, product_name
            FROM yearly LEFT JOIN {db}.dim_products p ON yearly.product_key = p.product_key),
        names AS (
            SELECT product_name, sum(yearly_sales) AS total_product_sales,
                   dense_rank() OVER (ORDER BY sum(yearly_sales) DESC) AS ranking
            FROM named GROUP BY product_name)
        SELECT order_year, product_key, named.product_name, yearly_sales, total_product_sales, ranking
        FROM named JOIN names ON named.product_name <=> names.product_name""",
    "product_category_analysis_by_year": """
        WITH yearly AS (
            SELECT order_year, category, sum(sales) AS yearly_category_sales
            FROM (SELECT year(order_date) AS order_year, product_key, sum(sales_amount) AS sales
                  FROM {db}.fact_sales WHERE order_date IS NOT NULL GROUP BY ALL)
            JOIN {db}.dim_products USING (product_key)
            WHERE category IS NOT NULL GROUP BY order_year, category),
        categories AS (
            SELECT category, sum(yearly_category_sales) AS total_category_sales,
                   dense_rank() OVER (ORDER BY sum(yearly_category_sales) DESC) AS ranking
            FROM yearly GROUP BY category)
        SELECT order_year, category, yearly_category_sales, total_category_sales, ranking
        FROM yearly JOIN categories USING (category)""",
    "age_group_spending": """
        SELECT age_group, sum(sales) AS total_sales, sum(lines) AS total_orders,
               sum(sales) DIV nullif(sum(priced), 0) AS average_order_value
        FROM (SELECT customer_key, sum(sales_amount) AS sales, count(*) AS lines, count(sales_amount) AS priced
              FROM {db}.fact_sales GROUP BY customer_key)
        JOIN {db}.report_customers USING (customer_key) GROUP BY age_group""",
    "age_group_report": """
        WITH bought AS (
            SELECT age_group, product_key, sum(quantity) AS quantity
            FROM (SELECT customer_key, age_group FROM {db}.report_customers) c
            LEFT JOIN {db}.fact_sales f ON c.customer_key = f.customer_key GROUP BY age_group, product_key),
        named AS (
            SELECT age_group, category, subcategory, product_name, sum(quantity) AS product_quantity
            FROM bought LEFT JOIN {db}.report_products p ON bought.product_key = p.product_key
            GROUP BY age_group, category, subcategory, product_name),
        summed AS (
            SELECT *, sum(product_quantity) OVER (PARTITION BY age_group, category) AS category_quantity,
                   sum(product_quantity) OVER (PARTITION BY age_group, subcategory) AS subcategory_quantity
            FROM named)
        SELECT age_group, category, subcategory, product_name, product_quantity,
               dense_rank() OVER (PARTITION BY age_group ORDER BY product_quantity DESC) AS rank_by_product,
               category_quantity, subcategory_quantity,
               dense_rank() OVER (PARTITION BY age_group ORDER BY category_quantity DESC) AS rank_by_category,
               dense_rank() OVER (PARTITION BY age_group ORDER BY subcategory_quantity DESC) AS rank_by_subcategory
        FROM summed""",
}
