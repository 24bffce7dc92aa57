"""Star-schema queries over a fact table and its dimensions.

Dimensions are joined through ``broadcast_if_small``: calendar and small
dimensions are broadcast, while dimensions that grow with the data (parts,
customers) fall back to a shuffle join once their plan size passes the bound.
Filters are written on the dimension columns so Catalyst pushes them into the
dimension scans before the join, and only referenced columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small


def discount_revenue(lineorder: DataFrame, dates: DataFrame, year: int = 1997,
                     discount: tuple[int, int] = (1, 3), max_quantity: int = 24) -> DataFrame:
    """sum(extended price * discount) for one year's small, discounted lines."""
    d = broadcast_if_small(dates.where(F.col("d_year") == year).select("d_datekey"))
    lo = lineorder.where(
        F.col("lo_discount").between(*discount) & (F.col("lo_quantity") < max_quantity)
    ).select("lo_orderdate", "lo_extendedprice", "lo_discount")
    j = lo.join(d, lo["lo_orderdate"] == d["d_datekey"])
    return j.agg(F.sum(F.col("lo_extendedprice") * F.col("lo_discount")).cast("bigint").alias("revenue"))


def brand_revenue(lineorder: DataFrame, dates: DataFrame, parts: DataFrame, suppliers: DataFrame,
                  category: str = "MFGR#12", region: str = "AMERICA") -> DataFrame:
    """Revenue by year and brand for one part category and supplier region."""
    p = broadcast_if_small(parts.where(F.col("p_category") == category).select("p_partkey", "p_brand1"))
    s = broadcast_if_small(suppliers.where(F.col("s_region") == region).select("s_suppkey"))
    d = broadcast_if_small(dates.select("d_datekey", "d_year"))
    j = (
        lineorder.select("lo_orderdate", "lo_partkey", "lo_suppkey", "lo_revenue")
        .join(p, F.col("lo_partkey") == F.col("p_partkey"))
        .join(s, F.col("lo_suppkey") == F.col("s_suppkey"))
        .join(d, F.col("lo_orderdate") == F.col("d_datekey"))
    )
    return (
        j.groupBy("d_year", "p_brand1").agg(F.sum("lo_revenue").alias("revenue"))
        .select("revenue", "d_year", "p_brand1").orderBy("d_year", "p_brand1")
    )


def city_revenue(lineorder: DataFrame, dates: DataFrame, customers: DataFrame, suppliers: DataFrame,
                 cities: tuple[str, ...] = ("UNITED KI1", "UNITED KI5"), yearmonth: str = "Dec1997") -> DataFrame:
    """Revenue between chosen customer and supplier cities in one month."""
    c = broadcast_if_small(customers.where(F.col("c_city").isin(*cities)).select("c_custkey", "c_city"))
    s = broadcast_if_small(suppliers.where(F.col("s_city").isin(*cities)).select("s_suppkey", "s_city"))
    d = broadcast_if_small(dates.where(F.col("d_yearmonth") == yearmonth).select("d_datekey", "d_year"))
    j = (
        lineorder.select("lo_orderdate", "lo_custkey", "lo_suppkey", "lo_revenue")
        .join(d, F.col("lo_orderdate") == F.col("d_datekey"))
        .join(s, F.col("lo_suppkey") == F.col("s_suppkey"))
        .join(c, F.col("lo_custkey") == F.col("c_custkey"))
    )
    return (
        j.groupBy("c_city", "s_city", "d_year").agg(F.sum("lo_revenue").alias("revenue"))
        .orderBy(F.col("d_year"), F.col("revenue").desc(), F.col("c_city"), F.col("s_city"))
    )


def top_counts(df: DataFrame, key: str, k: int, name: str = "n") -> DataFrame:
    """The k keys with most rows, ties by key; a top-k report over a partial
    and final aggregate, finished by TakeOrderedAndProject."""
    return df.groupBy(key).agg(F.count("*").alias(name)).orderBy(F.col(name).desc(), F.col(key)).limit(k)


def _line_rules(lineorder: DataFrame, dates: DataFrame, parts: DataFrame, suppliers: DataFrame,
                customers: DataFrame) -> tuple[DataFrame, list]:
    """Order lines joined with the dimensions' keys, and (rule, broken) conditions over them."""
    lo = lineorder
    fks = [
        ("fk_customer", "lo_custkey", customers, "c_custkey"),
        ("fk_part", "lo_partkey", parts, "p_partkey"),
        ("fk_supplier", "lo_suppkey", suppliers, "s_suppkey"),
        ("fk_orderdate", "lo_orderdate", dates, "d_datekey"),
        ("fk_commitdate", "lo_commitdate", dates, "d_datekey"),
    ]
    extra = []
    for rule, fk, dim, pk in fks:
        keys = broadcast_if_small(dim.select(F.col(pk).alias(f"__{rule}")).distinct())
        lo = lo.join(keys, F.col(fk) == F.col(f"__{rule}"), "left")
        extra.append((rule, F.col(f"__{rule}").isNull()))
    extra.append(("discount_range", F.coalesce(~F.col("lo_discount").between(0, 10), F.lit(True))))
    return lo, extra


def broken_line_rules(lines: DataFrame, dates: DataFrame, parts: DataFrame, suppliers: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``broken``: the foreign-key and discount rules that an order line breaks."""
    joined, rules = _line_rules(lines, dates, parts, suppliers, customers)
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull())
    return joined.select(*lines.columns, broken.alias("broken"))


def merge_rows(table: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """``table`` with the rows of ``batch`` replacing those of the same key or added to
    them; ``change`` says which. Both have the same columns. Of several batch rows with
    one key the largest counts, column by column, so the result doesn't depend on their order."""
    rest = [c for c in table.columns if c not in key]
    new = batch.groupBy(*key).agg(F.max(F.struct(*rest)).alias("new"))
    both = table.select(*key, F.struct(*rest).alias("old")).join(new, key, "full")
    change = F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "added").otherwise("replaced")
    return both.select(*key, change.alias("change"), F.coalesce("new", "old").alias("row")).select(
        *key, "row.*", "change").select(*table.columns, "change")


def constraint_violations(lineorder: DataFrame, dates: DataFrame, parts: DataFrame,
                          suppliers: DataFrame, customers: DataFrame) -> DataFrame:
    """Offending rows of primary-key, not-null, foreign-key and discount rules,
    as ``(table_name, rule, row)`` with the row rendered as JSON text.

    Repeated keys are found by a key aggregate (combined map-side, so a key
    repeated very often costs one row) and flagged through a join with the
    repeated keys only; NULL and range checks are row-local; each foreign key
    is a left join to the dimension's distinct keys (broadcast when small). A
    row breaking several rules appears once per rule.
    """

    def checked(df: DataFrame, table: str, pk: list[str], extra: list, cols: list[str]) -> DataFrame:
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | F.col(c).isNull()
        row = F.to_json(F.struct(*cols))
        repeated = df.groupBy(*pk).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
        flagged = df.join(broadcast_if_small(repeated), pk, "left").withColumn("__n", F.coalesce("__n", F.lit(1)))
        for name, cond in extra:
            flagged = flagged.withColumn(name, cond)
        rules = [F.when(F.col("__n") > 1, F.lit("primary_key")), F.when(any_null, F.lit("not_null"))]
        rules += [F.when(F.col(name), F.lit(name)) for name, _ in extra]
        return flagged.select(
            F.lit(table).alias("table_name"),
            F.explode(F.filter(F.array(*rules), lambda r: r.isNotNull())).alias("rule"),
            row.alias("row"),
        )

    lo, extra = _line_rules(lineorder, dates, parts, suppliers, customers)
    res = checked(lo, "lineorder", ["lo_orderkey", "lo_linenumber"], extra, lineorder.columns)
    for name, df, pk in [("ssb_dates", dates, "d_datekey"), ("ssb_parts", parts, "p_partkey"),
                         ("ssb_suppliers", suppliers, "s_suppkey"), ("ssb_customers", customers, "c_custkey")]:
        res = res.unionByName(checked(df, name, [pk], [], df.columns))
    return res


CONSTRAINT_RULES = (
    [(t, r) for t in ["lineorder", "ssb_dates", "ssb_parts", "ssb_suppliers", "ssb_customers"]
     for r in ["primary_key", "not_null"]]
    + [("lineorder", r) for r in ["fk_customer", "fk_part", "fk_supplier", "fk_orderdate",
                                  "fk_commitdate", "discount_range"]]
)


def constraint_counts(violations: DataFrame) -> DataFrame:
    """Violations per (table, rule) over the fixed rule list, zeros included."""
    spark = violations.sparkSession
    rules = spark.createDataFrame(CONSTRAINT_RULES, "table_name string, rule string")
    counts = violations.groupBy("table_name", "rule").agg(F.count("*").alias("violations"))
    return (
        rules.join(F.broadcast(counts), ["table_name", "rule"], "left")
        .select("table_name", "rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))
    )
