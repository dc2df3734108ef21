"""Reproducible synthetic rows, generated in parallel from ``spark.range``.

Every column is a pure expression of (seed, row id, column name), so the same
arguments give the same rows on any cluster and partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ordering import assign_ids


def unit_random(seed: int, column: str, id_col: str = "id") -> Column:
    """Deterministic uniform value in [0, 1) from seed, row id and column name."""
    h = F.xxhash64(F.lit(seed), F.col(id_col), F.lit(column))
    return F.pmod(h, F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30))


def uniform_int(seed: int, column: str, lo: int, hi: int, id_col: str = "id") -> Column:
    """Whole number in [lo, hi], both included."""
    return (F.lit(lo) + F.floor(unit_random(seed, column, id_col) * (hi - lo + 1))).cast("long")


def uniform_date(seed: int, column: str, lo: dt.date, hi: dt.date, id_col: str = "id") -> Column:
    span = (hi - lo).days
    return F.date_add(F.lit(lo), uniform_int(seed, column, 0, span, id_col).cast("int"))


def uniform_decimal(seed: int, column: str, lo: float, hi: float, scale: int = 2, id_col: str = "id") -> Column:
    """Decimal in [lo, hi] with ``scale`` digits, drawn on the grid of that scale."""
    step = 10 ** scale
    units = uniform_int(seed, column, int(round(lo * step)), int(round(hi * step)), id_col)
    return (units.cast(f"decimal(20,{scale})") / F.lit(step)).cast(f"decimal(12,{scale})")


def generate_table(spark: SparkSession, n: int, columns: dict[str, Column], start: int = 1,
                   id_name: str = "id", num_partitions: int | None = None) -> DataFrame:
    """``n`` rows with ids start..start+n-1 and the given column expressions of ``id``."""
    base = spark.range(start, start + n, numPartitions=num_partitions).withColumnRenamed("id", "id")
    out = base.withColumns(columns)
    if id_name != "id":
        out = out.withColumnRenamed("id", id_name)
    return out


def sample_foreign_keys(child: DataFrame, parent: DataFrame, parent_cols: list[str], seed: int,
                        child_id: str = "id", column: str = "parent") -> DataFrame:
    """Give each child row one existing parent row, drawn with replacement.

    Parents are numbered densely (without a global sort on one task), and
    each child picks number ``pmod(hash(seed, id), n_parents)``; the pick is
    an equi-join on that number, so it scales with both sides.
    """
    numbered = assign_ids(parent.select(*parent_cols), order=parent_cols, start=0, name="_pick")
    n_parents = numbered.count()
    if n_parents == 0:
        raise ValueError("no parent rows to draw keys from")
    picks = child.withColumn(
        "_pick", F.pmod(F.xxhash64(F.lit(seed), F.col(child_id), F.lit(column)), F.lit(n_parents))
    )
    return picks.join(numbered, "_pick", "inner").drop("_pick")
