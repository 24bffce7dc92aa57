"""BI analytics over sales rows: the tables behind seasonality charts,
year-over-year growth, crosstabs, drill-downs, regrouped members, dashboard
summaries, trend lines, loss makers, cross-filters and forecasts.

Every report first aggregates the fact rows to the grain it needs (a partial
plus final hash aggregate), so later steps such as windows, rollups or
self-joins run over the small aggregated table, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small


def sales_rows(lineorder: DataFrame, dates: DataFrame, parts: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows joined to date, part and customer dimensions with BI names:
    sales, profit (cents), category, subcategory, product, market, country,
    city, segment, quantity, year, month, quarter."""
    d = broadcast_if_small(dates.select("d_datekey", "d_year"))
    p = broadcast_if_small(parts.select("p_partkey", "p_category", "p_brand1"))
    c = broadcast_if_small(customers.select("c_custkey", "c_region", "c_nation", "c_city", "c_mktsegment"))
    j = (
        lineorder.select("lo_orderkey", "lo_linenumber", "lo_custkey", "lo_partkey", "lo_orderdate",
                         "lo_revenue", "lo_supplycost", "lo_quantity")
        .join(d, F.col("lo_orderdate") == F.col("d_datekey"))
        .join(p, F.col("lo_partkey") == F.col("p_partkey"))
        .join(c, F.col("lo_custkey") == F.col("c_custkey"))
    )
    month = (F.col("d_datekey") / 100).cast("bigint") % 100
    return j.select(
        "lo_orderkey", "lo_linenumber", "lo_custkey",
        F.col("lo_revenue").alias("sales"),
        (F.col("lo_revenue") - F.col("lo_supplycost")).alias("profit"),
        F.col("lo_quantity").alias("quantity"),
        F.col("p_category").alias("category"), F.col("p_brand1").alias("subcategory"),
        F.col("p_partkey").alias("product"), F.col("c_region").alias("market"),
        F.col("c_nation").alias("country"), F.col("c_city").alias("city"),
        F.col("c_mktsegment").alias("segment"), F.col("d_year").alias("year"),
        month.cast("int").alias("month"), ((month - 1) / 3 + 1).cast("int").alias("quarter"),
    )


def seasonality(sales: DataFrame, grain: str = "quarter") -> DataFrame:
    """Sales by category, year and quarter or month."""
    return (
        sales.groupBy("category", "year", F.col(grain).alias("period"))
        .agg(F.sum("sales").alias("sales"))
    )


def year_over_year(sales: DataFrame) -> DataFrame:
    """Monthly sales per category against the same month one year before.

    An equi self-join on (category, month, year - 1) over the monthly table,
    so a gap year yields NULL rather than an older year as ``lag`` would."""
    monthly = sales.groupBy("category", "year", "month").agg(F.sum("sales").alias("sales"))
    prior = monthly.select("category", "month", (F.col("year") + 1).alias("year"), F.col("sales").alias("prior"))
    j = monthly.join(prior, ["category", "year", "month"], "left")
    growth = F.when(F.col("prior") != 0, (F.col("sales") - F.col("prior")).cast("double") / F.abs(F.col("prior")))
    return j.select("category", "year", "month", "sales", "prior", growth.alias("growth"))


def crosstab(sales: DataFrame, years: list[int]) -> DataFrame:
    """Sales and profit per category, one column per listed year (NULL when none).
    Conditional sums in one aggregate: no pivot discovery pass."""
    aggs = [F.sum(F.when(F.col("year") == y, F.col("sales"))).alias(f"sales_{y}") for y in years]
    aggs += [F.sum(F.when(F.col("year") == y, F.col("profit"))).alias(f"profit_{y}") for y in years]
    return sales.groupBy("category").agg(*aggs)


def drill_down(sales: DataFrame) -> DataFrame:
    """Category, subcategory and product totals ranked by sales inside their parent.

    Aggregated to the product grain first; the rollup and the ranking windows
    then run on that small table. Level-0 ranking spans all categories."""
    base = sales.groupBy("category", "subcategory", "product").agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    rolled = (
        base.rollup("category", "subcategory", "product")
        .agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
             F.grouping_id().alias("gid"))
        .where(F.col("gid") != 7)
    )
    level = F.when(F.col("gid") == 3, 0).when(F.col("gid") == 1, 1).otherwise(2)
    rolled = rolled.withColumn("level", level.cast("int"))
    parent_cat = F.when(F.col("level") > 0, F.col("category"))
    parent_sub = F.when(F.col("level") > 1, F.col("subcategory"))
    w = Window.partitionBy("level", parent_cat, parent_sub).orderBy(F.col("sales").desc())
    return rolled.select("level", "category", "subcategory", "product", "sales", "profit",
                         F.rank().over(w).cast("int").alias("rank"))


def regroup_members(sales: DataFrame, mapping: DataFrame | None = None, below: float | None = None) -> DataFrame:
    """Merge countries into groups and total their sales.

    ``mapping`` (country, member) renames listed countries, others keep their
    name; with ``below``, countries under that share of total sales fold into
    'Other'. Without either, countries of market AMERICA become 'West' and
    all others 'East'."""
    by_country = sales.groupBy("country", "market").agg(F.sum("sales").alias("sales"))
    if below is not None:
        by_country = by_country.groupBy("country").agg(F.sum("sales").alias("sales"))
        total = by_country.select(F.sum("sales")).scalar()
        member = F.when(F.col("sales") < F.lit(below) * total, F.lit("Other")).otherwise(F.col("country"))
        named = by_country.withColumn("member", member)
    elif mapping is not None:
        named = by_country.join(broadcast_if_small(mapping), "country", "left").withColumn(
            "member", F.coalesce(F.col("member"), F.col("country")))
    else:
        named = by_country.withColumn("member", F.when(F.col("market") == "AMERICA", "West").otherwise("East"))
    return named.groupBy("member").agg(
        F.sum("sales").alias("sales"), F.count_distinct("country").cast("int").alias("countries"))


def measure_summary(sales: DataFrame) -> DataFrame:
    """Two dashboard views in one table: quantity by (category, segment,
    market) and sales and profit by (country, city)."""
    q = sales.groupBy("category", "segment", "market").agg(F.sum("quantity").cast("bigint").alias("quantity"))
    g = sales.groupBy("country", "city").agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    qv = q.select(F.lit("quantity").alias("view"), "category", "segment", "market",
                  null_s.alias("country"), null_s.alias("city"), "quantity",
                  null_l.alias("sales"), null_l.alias("profit"))
    gv = g.select(F.lit("geo").alias("view"), null_s.alias("category"), null_s.alias("segment"),
                  null_s.alias("market"), "country", "city", null_l.alias("quantity"), "sales", "profit")
    return qv.unionByName(gv)


def monthly_points(sales: DataFrame) -> DataFrame:
    """Per category, its months having rows: x = (year - 1992) * 12 + month, y = sales."""
    return sales.groupBy("category", "year", "month").agg(F.sum("sales").alias("y")).withColumn(
        "x", ((F.col("year") - 1992) * 12 + F.col("month")).cast("double"))


def trend_line(sales: DataFrame) -> DataFrame:
    """Least-squares slope, intercept and R squared of monthly sales per category."""
    pts = monthly_points(sales).withColumn("y", F.col("y").cast("double"))
    return pts.groupBy("category").agg(
        F.count("*").alias("points"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.when(F.var_pop("y") > 0, F.regr_r2("y", "x")).alias("r2"),
    )


def loss_makers(sales: DataFrame, below: int = -200000) -> DataFrame:
    """Detail rows of customers whose total profit is strictly below ``below``."""
    totals = sales.groupBy("lo_custkey").agg(F.sum("profit").alias("total_profit")).where(
        F.col("total_profit") < below)
    return sales.join(totals, "lo_custkey").select(
        F.col("lo_custkey").alias("customer"), "lo_orderkey", "lo_linenumber", "profit", "total_profit")


def cross_filter(sales: DataFrame, selection) -> DataFrame:
    """One selection applied to the category, segment and month views.

    The selected rows are aggregated once to (category, segment, month);
    grouping sets over that small table give all three views."""
    base = sales.where(selection).groupBy(
        "category", "segment",
        F.format_string("%04d-%02d", F.col("year"), F.col("month")).alias("ym"),
    ).agg(F.sum("sales").alias("sales"))
    gs = base.groupingSets([["category"], ["segment"], ["ym"]], "category", "segment", "ym").agg(
        F.sum("sales").alias("sales"), F.grouping_id().alias("gid"))
    view = F.when(F.col("gid") == 3, "category").when(F.col("gid") == 5, "segment").otherwise("month")
    member = F.when(F.col("gid") == 3, F.col("category")).when(F.col("gid") == 5, F.col("segment")).otherwise(F.col("ym"))
    return gs.select(view.alias("view"), member.alias("member"), F.col("sales").cast("bigint").alias("sales"))


def forecast(sales: DataFrame, horizon: int = 12) -> DataFrame:
    """Linear trend plus mean seasonal residual, for ``horizon`` months past each
    category's last point. Categories with fewer than two points give no rows."""
    pts = monthly_points(sales).withColumn("y", F.col("y").cast("double"))
    fit = pts.groupBy("category").agg(
        F.count("*").alias("n"), F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"), F.max("x").alias("last_x"),
    ).where((F.col("n") >= 2) & F.col("slope").isNotNull())
    resid = pts.join(fit, "category").withColumn(
        "r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x")))
    seasonal = resid.groupBy("category", "month").agg(F.avg("r").alias("season"))
    ahead = fit.select("category", "slope", "intercept", "last_x",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    ahead = ahead.withColumn("x", F.col("last_x") + F.col("h"))
    xi = F.col("x").cast("int")
    ahead = ahead.withColumn("year", (1992 + F.floor((xi - 1) / 12)).cast("int")).withColumn(
        "month", (F.pmod(xi - 1, F.lit(12)) + 1).cast("int"))
    j = ahead.join(seasonal, ["category", "month"], "left")
    return j.select("category", "year", "month",
                    (F.col("intercept") + F.col("slope") * F.col("x") + F.coalesce("season", F.lit(0.0))).alias("forecast"))


def event_trends(events: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Records and summed articles by year and root code, named from a lookup
    (codes missing from it keep a NULL name)."""
    agg = events.groupBy(F.year("date").alias("year"), "root_code").agg(
        F.count("*").alias("records"), F.sum("articles").cast("bigint").alias("articles"))
    if codes is None:
        return agg.select("year", "root_code", F.lit(None).cast("string").alias("code_name"), "records", "articles")
    return agg.join(broadcast_if_small(codes), "root_code", "left").select(
        "year", "root_code", "code_name", "records", "articles")


def event_timeline(events: DataFrame, grain: str = "year", countries: list[str] | None = None) -> DataFrame:
    """Records, articles and mean score per country and year or month."""
    e = events.where(F.col("country").isin(*countries)) if countries else events
    period = F.trunc(F.col("date").cast("date"), grain)
    return e.groupBy("country", period.alias("period")).agg(
        F.count("*").alias("records"), F.sum("articles").cast("bigint").alias("articles"),
        F.avg(F.col("score").cast("double")).alias("mean_score"))
