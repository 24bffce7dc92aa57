"""Star-schema jobs over ``lineorder`` and the ``ssb_*`` dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import joins, star
from quarry.session import read_table, run_dir

STAR_TABLES = ["lineorder", "ssb_dates", "ssb_parts", "ssb_suppliers", "ssb_customers"]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def star_discount_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue from discounts on small orders in 1997."""
    return star.discount_revenue(_t(spark, data_dir, "lineorder"), _t(spark, data_dir, "ssb_dates"))


def star_brand_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by year and brand for category MFGR#12 and suppliers in AMERICA."""
    return star.brand_revenue(_t(spark, data_dir, "lineorder"), _t(spark, data_dir, "ssb_dates"),
                              _t(spark, data_dir, "ssb_parts"), _t(spark, data_dir, "ssb_suppliers"))


def star_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue between two UK cities on both sides in December 1997."""
    return star.city_revenue(_t(spark, data_dir, "lineorder"), _t(spark, data_dir, "ssb_dates"),
                             _t(spark, data_dir, "ssb_customers"), _t(spark, data_dir, "ssb_suppliers"))


def max_revenue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line whose revenue equals the table maximum, ties kept."""
    lo = _t(spark, data_dir, "lineorder").select(
        "lo_orderkey", "lo_linenumber", "lo_partkey", "lo_suppkey", "lo_revenue")
    return joins.max_rows(lo, "lo_revenue")


def blend_revenue_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer nation and year, blended with supplier counts per nation."""
    lo = _t(spark, data_dir, "lineorder").select("lo_custkey", "lo_orderdate", "lo_revenue")
    c = joins.broadcast_if_small(_t(spark, data_dir, "ssb_customers").select("c_custkey", "c_nation"))
    d = joins.broadcast_if_small(_t(spark, data_dir, "ssb_dates").select("d_datekey", "d_year"))
    primary = (
        lo.join(c, F.col("lo_custkey") == F.col("c_custkey"))
        .join(d, F.col("lo_orderdate") == F.col("d_datekey"))
        .groupBy(F.col("c_nation").alias("nation"), F.col("d_year").alias("year"))
        .agg(F.sum("lo_revenue").alias("revenue"))
    )
    secondary = _t(spark, data_dir, "ssb_suppliers").groupBy(F.col("s_nation").alias("nation")).agg(
        F.count_distinct("s_suppkey").alias("suppliers"))
    return joins.blend(primary, secondary, ["nation"]).select("nation", "year", "revenue", "suppliers")


def check_star_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations per table; offending rows are written for inspection."""
    t = {n: _t(spark, data_dir, n) for n in STAR_TABLES}
    bad = star.constraint_violations(t["lineorder"], t["ssb_dates"], t["ssb_parts"],
                                     t["ssb_suppliers"], t["ssb_customers"])
    out = run_dir(spark, "star_violations")
    bad.write.partitionBy("table_name", "rule").parquet(out)
    return star.constraint_counts(spark.read.schema(bad.schema).parquet(out))


def merge_order_lines(fact: DataFrame, batch: DataFrame, dates: DataFrame, parts: DataFrame, suppliers: DataFrame,
                      customers: DataFrame) -> DataFrame:
    """Merge new and corrected order lines into the fact table.

    Lines that break a rule are stored apart with the rules' names and change nothing.
    The merged table, these lines and the numbers of lines replaced, added and rejected
    are written to a new folder; the merged table is returned."""
    spark = fact.sparkSession
    out = run_dir(spark, "merged_order_lines")
    star.broken_line_rules(batch.distinct(), dates, parts, suppliers, customers).write.parquet(f"{out}/batch")
    checked = spark.read.parquet(f"{out}/batch")
    rejected = checked.where(F.size("broken") > 0)
    rejected.write.parquet(f"{out}/rejected")
    star.merge_rows(fact, checked.where(F.size("broken") == 0).drop("broken"), ["lo_orderkey", "lo_linenumber"]).write.parquet(f"{out}/lineorder")
    merged = spark.read.parquet(f"{out}/lineorder")
    merged.groupBy("change").agg(F.count("*").alias("lines")).where("change <> 'kept'").union(
        rejected.select(F.lit("rejected"), F.count("*"))).write.parquet(f"{out}/report")
    return merged


STAR_DISCOUNT_REVENUE_SQL = """
SELECT CAST(sum(lo_extendedprice * lo_discount) AS BIGINT) AS revenue
FROM lineorder JOIN ssb_dates ON lo_orderdate = d_datekey
WHERE d_year = 1997 AND lo_discount BETWEEN 1 AND 3 AND lo_quantity < 24
"""

STAR_BRAND_REVENUE_SQL = """
SELECT CAST(sum(lo_revenue) AS BIGINT) AS revenue, d_year, p_brand1
FROM lineorder
JOIN ssb_dates ON lo_orderdate = d_datekey
JOIN ssb_parts ON lo_partkey = p_partkey
JOIN ssb_suppliers ON lo_suppkey = s_suppkey
WHERE p_category = 'MFGR#12' AND s_region = 'AMERICA'
GROUP BY d_year, p_brand1 ORDER BY d_year, p_brand1
"""

STAR_CITY_REVENUE_SQL = """
SELECT c_city, s_city, d_year, CAST(sum(lo_revenue) AS BIGINT) AS revenue
FROM lineorder
JOIN ssb_customers ON lo_custkey = c_custkey
JOIN ssb_suppliers ON lo_suppkey = s_suppkey
JOIN ssb_dates ON lo_orderdate = d_datekey
WHERE c_city IN ('UNITED KI1', 'UNITED KI5') AND s_city IN ('UNITED KI1', 'UNITED KI5')
  AND d_yearmonth = 'Dec1997'
GROUP BY c_city, s_city, d_year ORDER BY d_year, revenue DESC, c_city, s_city
"""

MAX_REVENUE_LINES_SQL = """
SELECT lo_orderkey, lo_linenumber, lo_partkey, lo_suppkey, lo_revenue
FROM lineorder WHERE lo_revenue = (SELECT max(lo_revenue) FROM lineorder)
"""

BLEND_REVENUE_SUPPLIERS_SQL = """
WITH p AS (
  SELECT c_nation AS nation, d_year AS year, CAST(sum(lo_revenue) AS BIGINT) AS revenue
  FROM lineorder JOIN ssb_customers ON lo_custkey = c_custkey JOIN ssb_dates ON lo_orderdate = d_datekey
  GROUP BY 1, 2),
s AS (SELECT s_nation AS nation, CAST(count(DISTINCT s_suppkey) AS BIGINT) AS suppliers FROM ssb_suppliers GROUP BY 1)
SELECT p.nation, p.year, p.revenue, s.suppliers FROM p LEFT JOIN s ON p.nation = s.nation
"""

CHECK_STAR_CONSTRAINTS_SQL = """
WITH lo AS (
  SELECT *, count(*) OVER (PARTITION BY lo_orderkey, lo_linenumber) AS n FROM lineorder),
v AS (
  SELECT 'lineorder' AS table_name, 'primary_key' AS rule, count(*) FILTER (WHERE n > 1) AS c FROM lo
  UNION ALL SELECT 'lineorder', 'not_null', count(*) FILTER (WHERE lo_orderkey IS NULL OR lo_linenumber IS NULL
    OR lo_custkey IS NULL OR lo_partkey IS NULL OR lo_suppkey IS NULL OR lo_orderdate IS NULL
    OR lo_orderpriority IS NULL OR lo_shippriority IS NULL OR lo_quantity IS NULL OR lo_extendedprice IS NULL
    OR lo_ordertotalprice IS NULL OR lo_discount IS NULL OR lo_revenue IS NULL OR lo_supplycost IS NULL
    OR lo_tax IS NULL OR lo_commitdate IS NULL OR lo_shipmode IS NULL) FROM lineorder
  UNION ALL SELECT 'lineorder', 'fk_customer', count(*) FROM lineorder
    WHERE lo_custkey IS NULL OR lo_custkey NOT IN (SELECT c_custkey FROM ssb_customers WHERE c_custkey IS NOT NULL)
  UNION ALL SELECT 'lineorder', 'fk_part', count(*) FROM lineorder
    WHERE lo_partkey IS NULL OR lo_partkey NOT IN (SELECT p_partkey FROM ssb_parts WHERE p_partkey IS NOT NULL)
  UNION ALL SELECT 'lineorder', 'fk_supplier', count(*) FROM lineorder
    WHERE lo_suppkey IS NULL OR lo_suppkey NOT IN (SELECT s_suppkey FROM ssb_suppliers WHERE s_suppkey IS NOT NULL)
  UNION ALL SELECT 'lineorder', 'fk_orderdate', count(*) FROM lineorder
    WHERE lo_orderdate IS NULL OR lo_orderdate NOT IN (SELECT d_datekey FROM ssb_dates WHERE d_datekey IS NOT NULL)
  UNION ALL SELECT 'lineorder', 'fk_commitdate', count(*) FROM lineorder
    WHERE lo_commitdate IS NULL OR lo_commitdate NOT IN (SELECT d_datekey FROM ssb_dates WHERE d_datekey IS NOT NULL)
  UNION ALL SELECT 'lineorder', 'discount_range', count(*) FROM lineorder
    WHERE lo_discount IS NULL OR lo_discount NOT BETWEEN 0 AND 10
  UNION ALL SELECT 'ssb_dates', 'primary_key', count(*) FROM ssb_dates
    WHERE d_datekey IN (SELECT d_datekey FROM ssb_dates GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'ssb_dates', 'not_null', count(*) FROM ssb_dates WHERE d_datekey IS NULL OR d_date IS NULL
    OR d_dayofweek IS NULL OR d_month IS NULL OR d_year IS NULL OR d_yearmonthnum IS NULL OR d_yearmonth IS NULL
    OR d_daynuminweek IS NULL OR d_daynuminmonth IS NULL OR d_daynuminyear IS NULL OR d_monthnuminyear IS NULL
    OR d_weeknuminyear IS NULL OR d_sellingseason IS NULL OR d_lastdayinweekfl IS NULL
    OR d_lastdayinmonthfl IS NULL OR d_holidayfl IS NULL OR d_weekdayfl IS NULL
  UNION ALL SELECT 'ssb_parts', 'primary_key', count(*) FROM ssb_parts
    WHERE p_partkey IN (SELECT p_partkey FROM ssb_parts GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'ssb_parts', 'not_null', count(*) FROM ssb_parts WHERE p_partkey IS NULL OR p_name IS NULL
    OR p_mfgr IS NULL OR p_category IS NULL OR p_brand1 IS NULL OR p_color IS NULL OR p_type IS NULL
    OR p_size IS NULL OR p_container IS NULL
  UNION ALL SELECT 'ssb_suppliers', 'primary_key', count(*) FROM ssb_suppliers
    WHERE s_suppkey IN (SELECT s_suppkey FROM ssb_suppliers GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'ssb_suppliers', 'not_null', count(*) FROM ssb_suppliers WHERE s_suppkey IS NULL
    OR s_name IS NULL OR s_address IS NULL OR s_city IS NULL OR s_nation IS NULL OR s_region IS NULL OR s_phone IS NULL
  UNION ALL SELECT 'ssb_customers', 'primary_key', count(*) FROM ssb_customers
    WHERE c_custkey IN (SELECT c_custkey FROM ssb_customers GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'ssb_customers', 'not_null', count(*) FROM ssb_customers WHERE c_custkey IS NULL
    OR c_name IS NULL OR c_address IS NULL OR c_city IS NULL OR c_nation IS NULL OR c_region IS NULL
    OR c_phone IS NULL OR c_mktsegment IS NULL
)
SELECT table_name, rule, CAST(c AS BIGINT) AS violations FROM v
"""


# Tuned layout per table: (bucketing key, sort keys). Small dimensions are left
# unbucketed; joins broadcast them instead of co-locating them.
TUNED_LAYOUT = {
    "lineorder": ("lo_partkey", ["lo_orderdate"]),
    "ssb_parts": ("p_partkey", ["p_category"]),
    "ssb_dates": (None, ["d_datekey"]),
    "ssb_suppliers": (None, ["s_region"]),
    "ssb_customers": (None, ["c_city"]),
}


def write_tuned_star(spark: SparkSession, data_dir: str, codec: str = "zstd", buckets: int | None = None) -> dict[str, str]:
    """Rewrite the star tables bucketed on their join key and sorted on their
    filter key; returns the catalog table name of each rewritten table."""
    from quarry.sources.tables import write_tuned

    root = run_dir(spark, "star_tuned")
    tag = root.rsplit("-", 1)[-1]
    names = {}
    for t in STAR_TABLES:
        dist, sort = TUNED_LAYOUT[t]
        name = f"{t}_tuned_{tag}"
        write_tuned(_t(spark, data_dir, t), name, f"{root}/{t}", dist, sort, codec, buckets)
        names[t] = name
    return names


def star_queries_on(lineorder: DataFrame, dates: DataFrame, parts: DataFrame, suppliers: DataFrame,
                    customers: DataFrame) -> dict[str, DataFrame]:
    """The three star queries over any copy of the star tables."""
    return {
        "star_discount_revenue": star.discount_revenue(lineorder, dates),
        "star_brand_revenue": star.brand_revenue(lineorder, dates, parts, suppliers),
        "star_city_revenue": star.city_revenue(lineorder, dates, customers, suppliers),
    }


def star_tuned_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the star tables in the tuned layout, record the load time and
    before/after timings of the star queries, and report rows per table."""
    import time

    t0 = time.perf_counter()
    names = write_tuned_star(spark, data_dir)
    load_s = time.perf_counter() - t0
    tuned = {t: spark.table(n) for t, n in names.items()}
    plain = {t: _t(spark, data_dir, t) for t in STAR_TABLES}
    order = ["lineorder", "ssb_dates", "ssb_parts", "ssb_suppliers", "ssb_customers"]
    timings = [("load", "tuned", load_s)]
    for label, tabs in (("original", plain), ("tuned", tuned)):
        for q, df in star_queries_on(*[tabs[t] for t in order]).items():
            t1 = time.perf_counter()
            df.write.format("noop").mode("overwrite").save()
            timings.append((q, label, time.perf_counter() - t1))
    spark.createDataFrame(timings, "step string, layout string, seconds double").write.parquet(
        run_dir(spark, "star_tuned_timings"))
    rows = [(t, tuned[t].count()) for t in order]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored files, bytes and rows of the star tables, original and tuned."""
    from quarry.sources.tables import storage_report as _report

    names = write_tuned_star(spark, data_dir)
    tables = {t: _t(spark, data_dir, t) for t in STAR_TABLES}
    tables.update({f"{t}_tuned": spark.table(n) for t, n in names.items()})
    return _report(spark, tables)


STAR_TUNED_LAYOUT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in STAR_TABLES)
