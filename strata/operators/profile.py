"""Aggregations and profiling. Every one plans as a partial (map-side) and a
final aggregation, so only one small row per group and task crosses the shuffle."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.scalar import parse_dirty_int


def count_rows(df: DataFrame, where: Column | None = None) -> DataFrame:
    return df.agg((F.count_if(where) if where is not None else F.count(F.lit(1))).alias("rows"))


def value_counts(df: DataFrame, cols: list[str], dropna: bool = False, name: str = "count") -> DataFrame:
    """Frequencies per combination, highest first; ``dropna`` drops groups with a NULL key (pandas style)."""
    src = df.na.drop("any", subset=cols) if dropna else df
    order = [F.desc(name)] + [F.asc_nulls_first(c) for c in cols]
    return src.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).orderBy(*order)


def sum_dirty_numbers(df: DataFrame, keys: list[str], column: str, rows: str = "rows", total: str = "total") -> DataFrame:
    """Per group, sum a text column of dirty numbers, skipping NULL and empty cells."""
    return (df.where(F.length(F.col(column)) > 0)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(rows), F.sum(parse_dirty_int(column)).alias(total)))


def groups_having_count(df: DataFrame, keys: list[str], column: str, n: int, name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(column).alias(name)).where(F.col(name) >= n)


def groups_having_distinct(df: DataFrame, keys: list[str], column: str, n: int, name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.countDistinct(column).alias(name)).where(F.col(name) >= n)


def average_age_by_prefix(df: DataFrame, code: str, when: str, as_of_year: int, min_avg: float,
                          prefix_len: int = 2) -> DataFrame:
    """Group by a code prefix; count and mean difference of calendar years; keep means above ``min_avg``."""
    return (df.groupBy(F.left(F.col(code), F.lit(prefix_len)).alias("prefix"))
            .agg(F.count(F.lit(1)).alias("reservations"),
                 F.avg((F.lit(as_of_year) - F.year(when)).cast("double")).alias("avg_age"))
            .where(F.col("avg_age") > F.lit(min_avg)))


def time_span(df: DataFrame, ts: str, by: list[str] | None = None, first: str = "first_event",
              last: str = "last_event", count: str = "events") -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(count), F.min(ts).alias(first), F.max(ts).alias(last)]
    return df.groupBy(*(by or [])).agg(*aggs)


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols).distinct()


def fold_dictionary(lookup: DataFrame, key: str, value: str) -> str:
    """'k:v,k:v,' over the lookup, keys in binary order."""
    return lookup.agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct(F.col(key).cast("string").alias("k"), F.col(value).cast("string").alias("v")))),
        lambda e: F.concat(e["k"], F.lit(":"), e["v"], F.lit(","))), "").alias("d")).first()["d"] or ""


def attach_dictionary(df: DataFrame, lookup: DataFrame, key: str, value: str, name: str = "dictionary") -> DataFrame:
    """Fold a small lookup into one 'k:v,k:v,' text and put it on every row (as a literal, no join)."""
    return df.withColumn(name, F.lit(fold_dictionary(lookup, key, value)))


def describe(df: DataFrame, cols: list[str], name: str = "measure") -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles, max per column, as doubles.

    Moments come from one aggregation; quartiles are exact, by position in
    the range-partitioned order (:func:`strata.operators.ordering.exact_quantiles`).
    """
    from strata.operators.ordering import exact_quantiles

    rows = []
    for c in cols:
        x = F.col(c).cast("double")
        m = df.agg(F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                   F.min(x).alias("min"), F.max(x).alias("max")).first()
        q25, q50, q75 = exact_quantiles(df, c, [0.25, 0.5, 0.75])
        std = m["std"]
        if std is not None and std != std:
            std = None
        rows.append((c, m["count"], m["mean"], std, m["min"], q25, q50, q75, m["max"]))
    return df.sparkSession.createDataFrame(
        rows, f"{name} string, count bigint, mean double, std double, min double, q25 double, q50 double, "
              "q75 double, max double")


def describe_frames(frames: dict[str, tuple[DataFrame, str]], name: str = "measure") -> DataFrame:
    """:func:`describe` of one column from each of several tables, one row per entry."""
    out = None
    for label, (df, c) in frames.items():
        row = describe(df.select(F.col(c)), [c], name).withColumn(name, F.lit(label))
        out = row if out is None else out.unionByName(row)
    return out


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, Spark type name, non-NULL count, total rows."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}")
                                                     for i, c in enumerate(df.columns)])
    stack = ", ".join(
        f"{i + 1}, '{c.replace(chr(39), chr(92) + chr(39))}', '{t}', _nn{i}"
        for i, (c, t) in enumerate((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    )
    return counts.selectExpr(
        f"stack({len(df.columns)}, {stack}) as (position, column_name, data_type, non_null)", "_rows as rows"
    ).withColumn("position", F.col("position").cast("int"))


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins over min..max with the last bin closed; empty bins kept with count 0.

    The range (two numbers) comes from one aggregation; values are binned
    against literals, counted per bin, and joined to the bin grid on the bin number.
    """
    x = F.col(column).cast("double")
    lo, hi = df.agg(F.min(x), F.max(x)).first()
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
                           F.lit(0).cast("long").alias("count"))
    width = (hi - lo) / bins
    v = F.col("_v")
    guess = F.floor((v - F.lit(lo)) / F.lit(width)) if width > 0 else F.lit(0)
    # Correct the floating-point guess so each bin obeys lower <= v < upper exactly.
    exact = (F.when(v < F.lit(lo) + guess * F.lit(width), guess - 1)
             .when(v >= F.lit(lo) + (guess + 1) * F.lit(width), guess + 1).otherwise(guess))
    binned = (df.where(x.isNotNull()).select(x.alias("_v"))
              .select((F.least(F.greatest(exact, F.lit(0)), F.lit(bins - 1)) if width > 0 else F.lit(0))
                      .cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    edges = grid.select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"))
    return edges.join(binned, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def correlation_matrix(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Pearson r for every ordered pair of distinct measures over rows where both are present.

    One aggregation computes every pair; r is NULL when either side has zero
    variance. Each left measure's partners are ranked by |r| descending, ties
    by partner name, NULL r last.
    """
    names = list(columns)
    base = df.select(*[columns[n].cast("double").alias(n) for n in names])
    aggs = []
    for a, b in permutations(names, 2):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a))
        xb = F.when(both, F.col(b))
        var_a = F.var_pop(xa)
        var_b = F.var_pop(xb)
        r = F.when((var_a > 0) & (var_b > 0), F.corr(xa, xb))
        aggs.append(F.struct(F.lit(a).alias("left"), F.lit(b).alias("right"), r.alias("r"),
                             F.count_if(both).alias("pairs")))
    wide = base.agg(F.array(*aggs).alias("_pairs"))
    long = wide.select(F.explode("_pairs").alias("p")).select("p.*")
    w = Window.partitionBy("left").orderBy(F.desc_nulls_last(F.abs("r")), F.asc("right"))
    return long.withColumn("rank", F.row_number().over(w))
