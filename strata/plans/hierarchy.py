"""Document hierarchies from flat tables: customers owning orders, suppliers
carrying the parts they ship, counts of nested children and top children."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import documents as D
from strata.operators.relational import top_k_per_group
from strata.sources.files import read_table

ORDER_FIELDS = ["o_orderkey", "o_orderdate", "o_totalprice", "o_orderstatus"]
PART_FIELDS = ["p_partkey", "p_name", "p_brand", "p_retailprice"]


def nest_orders_under_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer with its orders as a sorted array; customers without orders get an empty one."""
    customers = read_table(spark, folder, "customer").select("c_custkey", "c_name")
    orders = read_table(spark, folder, "orders").select("o_custkey", *ORDER_FIELDS)
    return D.nest_children(customers, orders, "c_custkey", "o_custkey", "orders", ORDER_FIELDS, "o_orderkey").select(
        "c_custkey", "c_name", "orders")


def nest_parts_under_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Each supplier with a copy of every part it shipped (distinct line-item pairs), sorted by part."""
    suppliers = read_table(spark, folder, "supplier").select("s_suppkey", "s_name")
    parts = read_table(spark, folder, "part").select(*PART_FIELDS)
    bridge = read_table(spark, folder, "lineitem").select("l_suppkey", "l_partkey")
    return D.nest_via_bridge(suppliers, bridge, parts, "s_suppkey", ("l_suppkey", "l_partkey"), "p_partkey",
                             "parts", PART_FIELDS).select("s_suppkey", "s_name", "parts")


def count_nested_children(spark: SparkSession, folder: str) -> DataFrame:
    """Parents, children and childless parents of the two nested collections."""
    orders = D.count_nested(read_table(spark, folder, "customer"), read_table(spark, folder, "orders"),
                            "c_custkey", "o_custkey", "orders")
    shipped = D.linked_children(read_table(spark, folder, "lineitem"), read_table(spark, folder, "part").select("p_partkey"),
                                ("l_suppkey", "l_partkey"), "p_partkey")
    return orders.unionByName(D.count_nested(read_table(spark, folder, "supplier"), shipped, "s_suppkey", "_p", "parts"))


def top_orders_per_customer(spark: SparkSession, folder: str, segment: str = "BUILDING", k: int = 10) -> DataFrame:
    """The ten largest orders of each customer of one market segment (ties to the smaller order key)."""
    customers = read_table(spark, folder, "customer").where(F.col("c_mktsegment") == segment).select("c_custkey")
    orders = read_table(spark, folder, "orders").select("o_custkey", "o_orderkey", "o_totalprice")
    joined = orders.join(customers, orders["o_custkey"] == customers["c_custkey"], "inner")
    ranked = top_k_per_group(joined, ["c_custkey"], [F.desc("o_totalprice"), F.asc("o_orderkey")], k)
    return ranked.select("c_custkey", F.col("rank").cast("int"), "o_orderkey", "o_totalprice")


NEST_ORDERS_UNDER_CUSTOMERS_SQL = """
  SELECT c.c_custkey, c.c_name,
         coalesce(o.orders, []) AS orders
  FROM customer c LEFT JOIN (
    SELECT o_custkey, list({'o_orderkey': o_orderkey, 'o_orderdate': o_orderdate, 'o_totalprice': o_totalprice,
                            'o_orderstatus': o_orderstatus} ORDER BY o_orderkey) AS orders
    FROM orders GROUP BY o_custkey) o ON o.o_custkey = c.c_custkey
"""

NEST_PARTS_UNDER_SUPPLIERS_SQL = """
  SELECT s.s_suppkey, s.s_name, coalesce(p.parts, []) AS parts
  FROM supplier s LEFT JOIN (
    SELECT b.l_suppkey, list({'p_partkey': p.p_partkey, 'p_name': p.p_name, 'p_brand': p.p_brand,
                              'p_retailprice': p.p_retailprice} ORDER BY p.p_partkey) AS parts
    FROM (SELECT DISTINCT l_suppkey, l_partkey FROM lineitem) b JOIN part p ON p.p_partkey = b.l_partkey
    GROUP BY b.l_suppkey) p ON p.l_suppkey = s.s_suppkey
"""

COUNT_NESTED_CHILDREN_SQL = f"""
  SELECT 'orders' AS collection, count(*) AS parents, sum(len(orders)) AS children,
         count(*) FILTER (WHERE len(orders) = 0) AS childless FROM ({NEST_ORDERS_UNDER_CUSTOMERS_SQL})
  UNION ALL
  SELECT 'parts', count(*), sum(len(parts)), count(*) FILTER (WHERE len(parts) = 0)
  FROM ({NEST_PARTS_UNDER_SUPPLIERS_SQL})
"""

TOP_ORDERS_PER_CUSTOMER_SQL = """
  SELECT * FROM (
    SELECT c.c_custkey, CAST(row_number() OVER (PARTITION BY c.c_custkey ORDER BY o.o_totalprice DESC, o.o_orderkey)
           AS INTEGER) AS rank, o.o_orderkey, o.o_totalprice
    FROM customer c JOIN orders o ON o.o_custkey = c.c_custkey WHERE c.c_mktsegment = 'BUILDING')
  WHERE rank <= 10
"""
