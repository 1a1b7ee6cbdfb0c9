"""Sales performance: sales and profit of order lines by product, customer and supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.dedup import drop_exact_duplicates
from quarry.operators.windows import rank_in_ranges
from quarry.session import checkpoint, read_table

DIMENSIONS = {"category": "p_type", "region": "r_name", "supplier": "s_name", "segment": "c_mktsegment"}


def priced_lines(lines: DataFrame, part: DataFrame) -> DataFrame:
    """Distinct order lines with their product type, sales and profit; the retail price serves as unit cost.

    An amount is null when a value in it is null or NaN.
    """
    known = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    priced = drop_exact_duplicates(lines).join(
        part.select(F.col("p_partkey").alias("l_partkey"), "p_type", "p_retailprice"), "l_partkey", "left"
    )
    sales = known("l_extendedprice") * (1 - known("l_discount"))
    return priced.select(
        "l_orderkey", "l_suppkey", "p_type", sales.alias("sales"), (sales - known("p_retailprice") * known("l_quantity")).alias("profit")
    )


def performance(
    lines: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame, part: DataFrame, supplier: DataFrame
) -> DataFrame:
    """Lines, sales and profit per value of every dimension, ranked by sales within it.

    A line whose key has no match, or whose value is missing, counts under the null value, so every dimension adds up
    to the same totals. Customers are joined to their region first, orders to these, and lines last, each once; the
    four values of a line are then totalled in one aggregate that combines rows before the shuffle.
    """
    places = nation.join(region, F.col("n_regionkey") == F.col("r_regionkey"), "left").select(F.col("n_nationkey").alias("c_nationkey"), "r_name")
    buyers = customer.join(places, "c_nationkey", "left").select(F.col("c_custkey").alias("o_custkey"), "r_name", "c_mktsegment")
    ordered = orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey").join(buyers, "o_custkey", "left").drop("o_custkey")
    sellers = supplier.select(F.col("s_suppkey").alias("l_suppkey"), "s_name")
    joined = priced_lines(lines, part).join(ordered, "l_orderkey", "left").join(sellers, "l_suppkey", "left")
    values = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(c).cast("string").alias("value")) for name, c in DIMENSIONS.items()])
    totals = joined.select(F.explode(values).alias("v"), "sales", "profit").groupBy("v.dimension", "v.value").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"), F.sum("sales").alias("total_sales"), F.avg("sales").alias("mean_sales"),
        F.sum("profit").alias("total_profit"),
    )
    return rank_in_ranges(checkpoint(totals), ["dimension"], [F.desc_nulls_last("total_sales"), F.asc_nulls_last("value")])


def sales_performance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and profit of every order line by product category, customer region, supplier and segment, best sellers first."""
    names = ("lineitem", "orders", "customer", "nation", "region", "part", "supplier")
    report = performance(*[read_table(spark, base_dir, name) for name in names])
    return report.select("dimension", "value", "n_lines", "total_sales", "mean_sales", "total_profit", "rank")


SALES_PERFORMANCE_REPORT_SQL = """
WITH l AS (SELECT DISTINCT * FROM lineitem),
known AS (SELECT l.*, l_extendedprice * (1 - l_discount) AS s, l_extendedprice * (1 - l_discount) - p_retailprice * l_quantity AS p,
                 p_type, r_name, s_name, c_mktsegment
          FROM l LEFT JOIN part ON l_partkey = p_partkey LEFT JOIN supplier ON l_suppkey = s_suppkey
          LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
          LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey),
d AS (SELECT 'category' AS dimension, p_type AS value, s, p FROM known UNION ALL SELECT 'region', r_name, s, p FROM known
      UNION ALL SELECT 'supplier', s_name, s, p FROM known UNION ALL SELECT 'segment', c_mktsegment, s, p FROM known),
t AS (SELECT dimension, value, count(*)::BIGINT AS n_lines, sum(s) FILTER (NOT isnan(s)) AS total_sales,
             avg(s) FILTER (NOT isnan(s)) AS mean_sales, sum(p) FILTER (NOT isnan(p)) AS total_profit FROM d GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY dimension ORDER BY total_sales DESC NULLS LAST, value NULLS LAST))::INTEGER AS rank FROM t
"""
