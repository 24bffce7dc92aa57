"""BI report jobs over the star schema's sales rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import bi
from quarry.session import read_table


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """lineorder joined to dates, parts and customers under BI names."""
    return bi.sales_rows(*(read_table(spark, data_dir, n)
                           for n in ("lineorder", "ssb_dates", "ssb_parts", "ssb_customers")))


def seasonality(spark: SparkSession, data_dir: str, grain: str = "quarter") -> DataFrame:
    """Sales by category, year and quarter (or month)."""
    return bi.seasonality(sales(spark, data_dir), grain)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly category sales with the same month of the prior year and growth."""
    return bi.year_over_year(sales(spark, data_dir))


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and profit per category pivoted over the years 1992-1998."""
    return bi.crosstab(sales(spark, data_dir), list(range(1992, 1999)))


def drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, brand and part totals ranked within their parent."""
    return bi.drill_down(sales(spark, data_dir))


def regroup_members(spark: SparkSession, data_dir: str, mapping: DataFrame | None = None,
                    below: float | None = None) -> DataFrame:
    """Countries merged into groups, by default West (market AMERICA) and East,
    with their sales. ``mapping`` and ``below`` are those of the operator."""
    return bi.regroup_members(sales(spark, data_dir), mapping, below)


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity by category/segment/market and sales/profit by country/city."""
    return bi.measure_summary(sales(spark, data_dir))


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of monthly sales per category."""
    return bi.trend_line(sales(spark, data_dir))


def loss_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of customers with total profit below -2,000 (cents: -200,000)."""
    return bi.loss_makers(sales(spark, data_dir), -200000)


def cross_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard views for market AMERICA in 1997."""
    return bi.cross_filter(sales(spark, data_dir), (F.col("market") == "AMERICA") & (F.col("year") == 1997))


def forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month sales forecast per category."""
    return bi.forecast(sales(spark, data_dir), 12)


SALES_ROWS_SQL = """
SELECT lo_orderkey, lo_linenumber, lo_custkey, lo_revenue AS sales, lo_revenue - lo_supplycost AS profit,
  lo_quantity AS quantity, p_category AS category, p_brand1 AS subcategory, p_partkey AS product,
  c_region AS market, c_nation AS country, c_city AS city, c_mktsegment AS segment, d_year AS year,
  CAST((d_datekey // 100) % 100 AS INTEGER) AS month,
  CAST(((d_datekey // 100) % 100 - 1) // 3 + 1 AS INTEGER) AS quarter
FROM lineorder JOIN ssb_dates ON lo_orderdate = d_datekey
JOIN ssb_parts ON lo_partkey = p_partkey JOIN ssb_customers ON lo_custkey = c_custkey
"""

SEASONALITY_SQL = f"""
WITH s AS ({SALES_ROWS_SQL})
SELECT category, year, quarter AS period, CAST(sum(sales) AS BIGINT) AS sales FROM s GROUP BY 1, 2, 3
"""

YEAR_OVER_YEAR_SQL = f"""
WITH s AS ({SALES_ROWS_SQL}),
m AS (SELECT category, year, month, CAST(sum(sales) AS BIGINT) AS sales FROM s GROUP BY 1, 2, 3)
SELECT a.category, a.year, a.month, a.sales, b.sales AS prior,
  CASE WHEN b.sales <> 0 THEN CAST(a.sales - b.sales AS DOUBLE) / abs(b.sales) END AS growth
FROM m a LEFT JOIN m b ON a.category = b.category AND a.month = b.month AND b.year = a.year - 1
"""

CROSSTAB_SQL = f"""
WITH s AS ({SALES_ROWS_SQL})
SELECT category,
""" + ",\n".join(f"  CAST(sum(CASE WHEN year = {y} THEN sales END) AS BIGINT) AS sales_{y}" for y in range(1992, 1999)) + ",\n" + \
    ",\n".join(f"  CAST(sum(CASE WHEN year = {y} THEN profit END) AS BIGINT) AS profit_{y}" for y in range(1992, 1999)) + """
FROM s GROUP BY category
"""

DRILL_DOWN_SQL = f"""
WITH s AS ({SALES_ROWS_SQL}),
l AS (
  SELECT 0 AS level, category, NULL::VARCHAR AS subcategory, NULL::BIGINT AS product,
         sum(sales) AS sales, sum(profit) AS profit FROM s GROUP BY category
  UNION ALL
  SELECT 1, category, subcategory, NULL::BIGINT, sum(sales), sum(profit) FROM s GROUP BY category, subcategory
  UNION ALL
  SELECT 2, category, subcategory, product, sum(sales), sum(profit) FROM s GROUP BY category, subcategory, product)
SELECT CAST(level AS INTEGER) AS level, category, subcategory, product,
  CAST(sales AS BIGINT) AS sales, CAST(profit AS BIGINT) AS profit,
  CAST(rank() OVER (PARTITION BY level, CASE WHEN level > 0 THEN category END,
                    CASE WHEN level > 1 THEN subcategory END ORDER BY sales DESC) AS INTEGER) AS rank
FROM l
"""

REGROUP_MEMBERS_SQL = f"""
WITH s AS ({SALES_ROWS_SQL})
SELECT CASE WHEN market = 'AMERICA' THEN 'West' ELSE 'East' END AS member,
  CAST(sum(sales) AS BIGINT) AS sales, CAST(count(DISTINCT country) AS INTEGER) AS countries
FROM s GROUP BY 1
"""

MEASURE_SUMMARY_SQL = f"""
WITH s AS ({SALES_ROWS_SQL})
SELECT 'quantity' AS view, category, segment, market, NULL::VARCHAR AS country, NULL::VARCHAR AS city,
  CAST(sum(quantity) AS BIGINT) AS quantity, NULL::BIGINT AS sales, NULL::BIGINT AS profit
FROM s GROUP BY category, segment, market
UNION ALL
SELECT 'geo', NULL, NULL, NULL, country, city, NULL, CAST(sum(sales) AS BIGINT), CAST(sum(profit) AS BIGINT)
FROM s GROUP BY country, city
"""

MONTHLY_POINTS_SQL = f"""
SELECT category, year, month, CAST(sum(sales) AS DOUBLE) AS y, CAST((year - 1992) * 12 + month AS DOUBLE) AS x
FROM ({SALES_ROWS_SQL}) s GROUP BY category, year, month
"""

TREND_LINE_SQL = f"""
SELECT category, CAST(count(*) AS BIGINT) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
  CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM ({MONTHLY_POINTS_SQL}) p GROUP BY category
"""

LOSS_MAKERS_SQL = f"""
WITH s AS ({SALES_ROWS_SQL}),
t AS (SELECT lo_custkey, sum(profit) AS total_profit FROM s GROUP BY 1 HAVING sum(profit) < -200000)
SELECT s.lo_custkey AS customer, lo_orderkey, lo_linenumber, profit, CAST(total_profit AS BIGINT) AS total_profit
FROM s JOIN t ON s.lo_custkey = t.lo_custkey
"""

CROSS_FILTER_SQL = f"""
WITH s AS (SELECT * FROM ({SALES_ROWS_SQL}) x WHERE market = 'AMERICA' AND year = 1997)
SELECT 'category' AS view, category AS member, CAST(sum(sales) AS BIGINT) AS sales FROM s GROUP BY 2
UNION ALL SELECT 'segment', segment, CAST(sum(sales) AS BIGINT) FROM s GROUP BY 2
UNION ALL SELECT 'month', printf('%04d-%02d', year, month), CAST(sum(sales) AS BIGINT) FROM s GROUP BY 2
"""

FORECAST_SQL = f"""
WITH p AS ({MONTHLY_POINTS_SQL}),
f AS (SELECT category, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, max(x) AS last_x
      FROM p GROUP BY category HAVING count(*) >= 2 AND regr_slope(y, x) IS NOT NULL),
r AS (SELECT p.category, p.month, avg(p.y - (f.intercept + f.slope * p.x)) AS season
      FROM p JOIN f ON p.category = f.category GROUP BY 1, 2),
a AS (SELECT f.*, f.last_x + h AS x FROM f, range(1, 13) t(h))
SELECT a.category, CAST(1992 + (CAST(a.x AS INTEGER) - 1) // 12 AS INTEGER) AS year,
  CAST((CAST(a.x AS INTEGER) - 1) % 12 + 1 AS INTEGER) AS month,
  a.intercept + a.slope * a.x + coalesce(r.season, 0) AS forecast
FROM a LEFT JOIN r ON a.category = r.category AND r.month = (CAST(a.x AS INTEGER) - 1) % 12 + 1
"""
