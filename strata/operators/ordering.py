"""Global order without a single-task window.

A window with no PARTITION BY moves every row to one task. Instead rows are
range-partitioned on the order key, sorted inside each range, tagged with
their position inside the range, and shifted by the sizes of the ranges
before them. Only one number per range (the offsets) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def range_count(df: DataFrame, requested: int | None = None) -> int:
    """How many ranges to cut: the requested number, else the session's shuffle partitions."""
    return requested or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _cols(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def assign_ids(df: DataFrame, order: list[str | Column], start: int = 1, name: str = "id",
               num_ranges: int | None = None) -> DataFrame:
    """Dense sequential numbers start, start+1, ... in the given order (an auto-increment key).

    The order should end with a unique key; rows equal on the whole order get
    consecutive numbers in an unspecified order. The tagged rows are
    checkpointed to the shared checkpoint folder so that the numbers survive
    recomputation after a lost executor.
    """
    checkpoint_root(df.sparkSession)
    n = range_count(df, num_ranges)
    keys = _cols(order)
    tagged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    tagged = tagged.withColumns({
        "_range": F.shiftright(F.col("_mid"), _LOCAL_BITS).cast("int"),
        "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    })
    sizes = {r["_range"]: r["_n"] for r in tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).collect()}
    offsets, running = [], 0
    for r in range(max(sizes) + 1 if sizes else 0):
        offsets.append(running)
        running += sizes.get(r, 0)
    offset_col = F.get(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_range")) if offsets else F.lit(0)
    return tagged.withColumn(name, offset_col + F.col("_local") + F.lit(start)).drop("_mid", "_range", "_local")


def running_sums(df: DataFrame, order: list[str | Column], sums: dict[str, str],
                 num_ranges: int | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Running totals (first row through the current row, in ``order``) of several columns.

    Rows are range-partitioned on the order and checkpointed; each range's
    totals (one row per range) give the offsets, and a window partitioned by
    range adds them to the sums inside the range. Returns the rows with the
    running columns ``sums = {output: input}`` and the grand totals per input.
    """
    checkpoint_root(df.sparkSession)
    n = range_count(df, num_ranges)
    keys = _cols(order)
    tagged = (df.repartitionByRange(n, *keys).withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    inputs = list(dict.fromkeys(sums.values()))
    per_range = {r["_range"]: r for r in tagged.groupBy("_range").agg(
        *[F.sum(c).alias(c) for c in inputs]).collect()}
    totals = {c: 0 for c in inputs}
    offsets = {c: [] for c in inputs}
    for r in range(max(per_range) + 1 if per_range else 0):
        for c in inputs:
            offsets[c].append(totals[c])
            totals[c] += (per_range[r][c] or 0) if r in per_range else 0
    w = Window.partitionBy("_range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = tagged.withColumns({
        name: F.sum(src).over(w) + (F.get(F.array(*[F.lit(o).cast("long") for o in offsets[src]]), F.col("_range"))
                                    if offsets[src] else F.lit(0))
        for name, src in sums.items()})
    return out.drop("_range"), totals


def exact_quantiles(df: DataFrame, column: str, qs: list[float]) -> list[float | None]:
    """Quantiles with linear interpolation between closest ranks (position q * (n - 1), 0-based).

    Exact without holding the values in one task: equal values are counted
    first, running totals of the counts give the positions each value takes,
    and only the values at the needed positions are fetched.
    """
    counts = (df.select(F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull())
              .groupBy("_v").agg(F.count(F.lit(1)).alias("_n")))
    upto, totals = running_sums(counts, ["_v"], {"_upto": "_n"})
    n = totals["_n"]
    if n == 0:
        return [None for _ in qs]
    wanted = sorted({int(p) for q in qs for p in (q * (n - 1) // 1, -(-(q * (n - 1)) // 1))})
    held = F.filter(F.array(*[F.lit(p).cast("long") for p in wanted]),
                    lambda p: (p < F.col("_upto")) & (p >= F.col("_upto") - F.col("_n")))
    picked = {r["_pos"]: r["_v"] for r in upto.select("_v", F.explode(held).alias("_pos")).collect()}
    out = []
    for q in qs:
        pos = q * (n - 1)
        lo, hi = int(pos // 1), int(-(-pos // 1))
        frac = pos - lo
        out.append(picked[lo] + (picked[hi] - picked[lo]) * frac)
    return out
