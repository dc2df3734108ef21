"""Fan-out joins answered without forming the pairs.

A join of two tables on a customer key, followed by counts or sums per
customer, multiplies rows: a customer with a reservations and b tickets
yields a*b pairs, and a hot customer puts all of them into one task. The
same totals follow from per-key aggregates of each side, which Spark
computes map-side before any shuffle:

    pairs = n_l * n_r,  sum(left value) = s_l * n_r,  sum(right value) = n_l * s_r.

A disjunctive condition (A OR B) is handled by inclusion-exclusion over
equi-joins: A + B - (A AND B).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _side(df: DataFrame, key: str, cols: list[tuple[str, str]], value: str | None, tag: str) -> DataFrame:
    group = [F.col(key).alias("_key")] + [F.col(c).alias(f"_k{i}") for i, c in enumerate(n for n, _ in cols)]
    aggs = [F.count(F.lit(1)).alias(f"_n_{tag}")]
    if value is not None:
        aggs.append(F.sum(value).alias(f"_s_{tag}"))
    return df.groupBy(*group).agg(*aggs)


def _equi_pair_totals(left: DataFrame, right: DataFrame, key: str, pairs: list[tuple[str, str]],
                      left_value: str | None, right_value: str | None) -> DataFrame:
    lhs = _side(left, key, [(lc, "l") for lc, _ in pairs], left_value, "l")
    rhs = _side(right, key, [(rc, "r") for _, rc in pairs], right_value, "r")
    on = ["_key"] + [f"_k{i}" for i in range(len(pairs))]
    joined = lhs.join(rhs, on, "inner")
    out = {"pairs": F.col("_n_l") * F.col("_n_r")}
    if left_value is not None:
        out["left_sum"] = F.col("_s_l") * F.col("_n_r")
    if right_value is not None:
        out["right_sum"] = F.col("_n_l") * F.col("_s_r")
    return joined.select("_key", *[v.alias(k) for k, v in out.items()])


def pair_totals(left: DataFrame, right: DataFrame, key: str,
                any_of: list[list[tuple[str, str]]] | None = None,
                left_value: str | None = None, right_value: str | None = None) -> DataFrame:
    """Per key: number of (left, right) pairs and the sums of each side's value over the pairs.

    ``any_of`` lists alternative equality conditions, each a list of
    (left column, right column) pairs; a pair of rows qualifies when any
    alternative holds. Supported: none (every pair of the key), one, or two
    alternatives. The result has columns key, pairs, left_sum, right_sum.
    """
    alts = any_of or [[]]
    if len(alts) > 2:
        raise ValueError("at most two alternative conditions")
    terms = [(1, _equi_pair_totals(left, right, key, a, left_value, right_value)) for a in alts]
    if len(alts) == 2:
        both = alts[0] + alts[1]
        terms.append((-1, _equi_pair_totals(left, right, key, both, left_value, right_value)))
    signed = [t.select("_key", *[(F.lit(sign) * F.col(c)).alias(c) for c in t.columns if c != "_key"])
              for sign, t in terms]
    union = reduce(lambda a, b: a.unionByName(b), signed)
    aggs = [F.sum(c).alias(c) for c in union.columns if c != "_key"]
    return union.groupBy("_key").agg(*aggs).withColumnRenamed("_key", key).where(F.col("pairs") > 0)


def pair_count(left: DataFrame, right: DataFrame, key: str, left_filter: Column | None = None,
               right_filter: Column | None = None) -> DataFrame:
    """Per key, the number of (left, right) pairs after filtering each side."""
    lhs = left.where(left_filter) if left_filter is not None else left
    rhs = right.where(right_filter) if right_filter is not None else right
    return pair_totals(lhs, rhs, key).select(key, "pairs")
