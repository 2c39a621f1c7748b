"""Sales reports over the stored sales table (``purchases``).

Each report reads the table, keeps complete sales (all fourteen event fields present),
and applies one analysis from :mod:`shopflow.operators.sales`. The ``*_SQL`` constants
state the same results in portable SQL over a ``purchases`` view; tests run them in
DuckDB as an independent check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import sales as ops
from shopflow.schemas import EVENT_FIELDS
from shopflow.sources.tables import read_table


def complete_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sales whose fourteen event fields are all non-null (pushed to the scan)."""
    return ops.complete_events(read_table(spark, tables_dir, "purchases"))


def total_sales_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.location_totals(complete_sales(spark, tables_dir))


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.product_revenue(complete_sales(spark, tables_dir))


def customer_purchase_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hourly_trends(complete_sales(spark, tables_dir))


def payment_method_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.payment_revenue(complete_sales(spark, tables_dir))


def avg_customer_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.spend_per_unit(complete_sales(spark, tables_dir))


def top_selling_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.location_product_units(complete_sales(spark, tables_dir))


def sales_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.state_revenue(complete_sales(spark, tables_dir))


def units_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.product_units(complete_sales(spark, tables_dir))


def units_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.state_units(complete_sales(spark, tables_dir))


def spend_per_unit_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.spend_per_unit(complete_sales(spark, tables_dir), keys=("state",))


def payment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.payment_share(complete_sales(spark, tables_dir))


def hourly_revenue_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hourly_series(complete_sales(spark, tables_dir))


def daily_location_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_location_sales(complete_sales(spark, tables_dir))


def top_products_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_products_per_location(complete_sales(spark, tables_dir), k=3)


def customer_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.customer_summary(read_table(spark, tables_dir, "purchases"))


def distinct_customers_per_location_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_customers_approx(complete_sales(spark, tables_dir))


def amount_quantiles_by_state_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.amount_quantiles_approx(complete_sales(spark, tables_dir))


def latest_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_sale(read_table(spark, tables_dir, "purchases"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.products_bought_together(read_table(spark, tables_dir, "purchases"))


def forecast_product_demand(spark: SparkSession, tables_dir: str, start: dt.datetime = dt.datetime(2025, 4, 22)) -> DataFrame:
    """Units of each product expected in the two weeks from ``start`` (UTC), beside those of the two weeks before."""
    return ops.demand_forecast(read_table(spark, tables_dir, "purchases"), start)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over a ``purchases`` view.

COMPLETE_SALES_SQL = "SELECT * FROM purchases WHERE " + " AND ".join(
    f'"{name}" IS NOT NULL' for name in EVENT_FIELDS
)


def _ratio_sql(revenue: str, units: str) -> str:
    """Exact revenue/units rounded half away from zero to cents, in integer arithmetic."""
    cents = f"CAST(({revenue}) * 100 AS HUGEINT)"
    return (
        f"CASE WHEN ({units}) = 0 THEN NULL ELSE CAST("
        f"sign({cents}) * sign({units}) * ((2 * abs({cents}) + abs({units})) // (2 * abs({units})))"
        f" AS DECIMAL(38,2)) * 0.01 END"
    )


TOTAL_SALES_PER_LOCATION_SQL = f"""
SELECT state, city, branch,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_sales
FROM ({COMPLETE_SALES_SQL}) s
GROUP BY state, city, branch
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT product_name, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM ({COMPLETE_SALES_SQL}) s
GROUP BY product_name
ORDER BY total_revenue DESC, product_name ASC
"""

CUSTOMER_PURCHASE_TRENDS_SQL = f"""
SELECT {{'start': h, 'end': h + INTERVAL 1 HOUR}} AS "window",
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM (SELECT *, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS h
      FROM ({COMPLETE_SALES_SQL}) c) s
GROUP BY h
"""

PAYMENT_METHOD_DISTRIBUTION_SQL = f"""
SELECT payment_method, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM ({COMPLETE_SALES_SQL}) s
GROUP BY payment_method
"""

AVG_CUSTOMER_SPENDING_SQL = f"""
SELECT state, city, branch,
       CAST({_ratio_sql("SUM(total_amount)", "SUM(CAST(quantity AS BIGINT))")} AS DECIMAL(21,2))
         AS avg_spending_per_item
FROM ({COMPLETE_SALES_SQL}) s
GROUP BY state, city, branch
"""

TOP_SELLING_PRODUCTS_SQL = f"""
SELECT state, city, branch, product_name, CAST(SUM(quantity) AS BIGINT) AS total_sold
FROM ({COMPLETE_SALES_SQL}) s
GROUP BY state, city, branch, product_name
ORDER BY total_sold DESC, state, city, branch, product_name
"""

SALES_BY_STATE_SQL = f"""
SELECT state, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_sales
FROM ({COMPLETE_SALES_SQL}) s
GROUP BY state
"""

UNITS_BY_PRODUCT_SQL = f"""
SELECT product_name, CAST(SUM(quantity) AS BIGINT) AS total_sold
FROM ({COMPLETE_SALES_SQL}) s
GROUP BY product_name
"""

UNITS_BY_STATE_SQL = f"""
SELECT state, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM ({COMPLETE_SALES_SQL}) s
GROUP BY state
"""

SPEND_PER_UNIT_BY_STATE_SQL = f"""
SELECT state,
       CAST({_ratio_sql("SUM(total_amount)", "SUM(CAST(quantity AS BIGINT))")} AS DECIMAL(21,2))
         AS avg_spending_per_item
FROM ({COMPLETE_SALES_SQL}) s
GROUP BY state
"""

PAYMENT_SHARE_SQL = f"""
WITH m AS (
  SELECT payment_method, SUM(total_amount) AS rev
  FROM ({COMPLETE_SALES_SQL}) s GROUP BY payment_method),
t AS (SELECT SUM(rev) AS grand FROM m)
SELECT payment_method, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CASE WHEN grand = 0 THEN NULL ELSE CAST(rev AS DOUBLE) / CAST(grand AS DOUBLE) END AS share
FROM m, t
"""

HOURLY_REVENUE_SERIES_SQL = f"""
SELECT h AS start_time, h + INTERVAL 1 HOUR AS end_time,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM (SELECT *, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS h
      FROM ({COMPLETE_SALES_SQL}) c) s
GROUP BY h
ORDER BY start_time
"""

DAILY_LOCATION_SALES_SQL = f"""
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS sale_date, state, city, branch,
       COUNT(*) AS sales, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_sales
FROM ({COMPLETE_SALES_SQL}) s
GROUP BY ALL
"""

TOP_PRODUCTS_PER_LOCATION_SQL = f"""
SELECT * FROM (
  SELECT state, city, branch, product_name, total_sold,
         CAST(row_number() OVER (PARTITION BY state, city, branch
                                 ORDER BY total_sold DESC, product_name ASC) AS INTEGER) AS rank
  FROM (SELECT state, city, branch, product_name, CAST(SUM(quantity) AS BIGINT) AS total_sold
        FROM ({COMPLETE_SALES_SQL}) s GROUP BY ALL) u) r
WHERE rank <= 3
"""

CUSTOMER_PURCHASE_SUMMARY_SQL = """
SELECT customer_id, COUNT(*) AS sales, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_spent,
       MIN("timestamp" AT TIME ZONE 'UTC') AS first_purchase,
       MAX("timestamp" AT TIME ZONE 'UTC') AS last_purchase
FROM purchases
GROUP BY customer_id
"""

LATEST_SALE_SQL = """
SELECT id, customer_id, product_id, product_name, quantity, state, city, branch,
       "timestamp" AT TIME ZONE 'UTC' AS "timestamp", date, time, month, year,
       shopping_experience, payment_method, total_amount
FROM purchases
WHERE "timestamp" IS NOT NULL
ORDER BY "timestamp" DESC, id DESC
LIMIT 1
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id, product_name FROM purchases WHERE quantity > 0 AND customer_id <> 1),
n AS (SELECT product_name, COUNT(*) AS buyers FROM b GROUP BY product_name),
p AS (SELECT x.product_name AS product_a, y.product_name AS product_b, COUNT(*) AS customers
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_name < y.product_name GROUP BY ALL)
SELECT product_a, product_b, customers, na.buyers AS customers_a, nb.buyers AS customers_b,
       customers * CAST((SELECT COUNT(DISTINCT customer_id) FROM b) AS DOUBLE) / (CAST(na.buyers AS DOUBLE) * nb.buyers) AS lift
FROM p JOIN n na ON na.product_name = product_a JOIN n nb ON nb.product_name = product_b
"""
