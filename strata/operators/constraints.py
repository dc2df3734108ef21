"""Declared constraints checked after a load, reported as tables of violations.

File formats enforce no keys, so primary-key, foreign-key, not-null and
length rules are evaluated as ordinary aggregations and anti-joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.relational import anti_join


def check_unique(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Key values (NULLs ignored) that occur more than once, with their count."""
    keys = [key] if isinstance(key, str) else key
    present = df.na.drop("any", subset=keys)
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") > 1)


def check_foreign_key(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent."""
    parents = parent.select(F.col(parent_key).alias("_pk")).distinct()
    return anti_join(child.where(F.col(child_key).isNotNull()), parents, F.col(child_key) == F.col("_pk"))


def unique_violations(df: DataFrame, key: str) -> DataFrame:
    """Number of distinct key values occurring more than once, as one row."""
    return check_unique(df, key).agg(F.count(F.lit(1)).alias("violations"))


def foreign_key_violations(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Number of child rows with a dangling non-NULL reference, as one row."""
    return check_foreign_key(child, parent, child_key, parent_key).agg(F.count(F.lit(1)).alias("violations"))


def check_columns(df: DataFrame, required: list[str], max_lengths: dict[str, int]) -> DataFrame:
    """Counts of NOT NULL and maximum-length (in characters) violations per column, in one aggregation.

    One row per declared (column, rule), zero counts included.
    """
    rules = [(c, "not_null", F.col(c).isNull()) for c in required]
    rules += [(c, "max_length", F.char_length(F.col(c)) > F.lit(n)) for c, n in max_lengths.items()]
    counted = df.agg(*[F.count_if(cond).alias(f"_v{i}") for i, (_, _, cond) in enumerate(rules)])
    stack = ", ".join(f"'{c}', '{rule}', _v{i}" for i, (c, rule, _) in enumerate(rules))
    return counted.selectExpr(f"stack({len(rules)}, {stack}) as (column_name, rule, violations)")


def column_violations(df: DataFrame, key: str, required: list[str], max_lengths: dict[str, int],
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per offending (key, column, rule); ``length`` is the character count for max_length.
    ``keep`` names further columns to return."""
    checks = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"),
                                                F.lit(None).cast("int").alias("length")))
              for c in required]
    checks += [F.when(F.char_length(F.col(c)) > F.lit(n),
                      F.struct(F.lit(c).alias("column_name"), F.lit("max_length").alias("rule"),
                               F.char_length(F.col(c)).cast("int").alias("length")))
               for c, n in max_lengths.items()]
    found = F.filter(F.array(*checks), lambda s: s.isNotNull())
    return df.select(key, *keep, F.explode(found).alias("_v")).select(key, *keep, "_v.*")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
