"""Projections, filters, cleaning, joins, sorts, limits and ranking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.scalar import word_boundary_pattern


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---- projections and filters -------------------------------------------------

def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Case-sensitive substring match; NULL and empty strings never match."""
    return df.where(F.col(column).contains(text) & (F.length(column) > 0))


def filter_lexicon(df: DataFrame, column: str, terms: list[str], case_insensitive: bool = False) -> DataFrame:
    """Keep texts holding any term as a whole word."""
    return df.where(F.col(column).rlike(word_boundary_pattern(terms, case_insensitive)))


def filter_terms(df: DataFrame, column: str, terms: DataFrame) -> DataFrame:
    """Keep texts holding any term of a lexicon of any size as a whole word, or as whole words.

    ``terms`` has one text column. Each term is found through its longest word, so a text meets only the terms
    that share one of its words. A term of several words is then looked up in the text as it is written.
    Letter case counts. A term without a letter, digit or underscore matches nothing.
    """
    word = F.lit(r"[\p{L}\p{N}_]+")
    longest = F.array_max(F.transform(F.regexp_extract_all("_term", word, 0), lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))
    lexicon = terms.toDF("_term").distinct().select("_term", longest["w"].alias("_word")).where("_word IS NOT NULL")
    texts = df.select(F.sha2(column, 256).alias("_text_id"), F.col(column).alias("_text")).where("_text IS NOT NULL")
    met = texts.select("_text_id", F.explode(F.array_distinct(F.regexp_extract_all("_text", word, 0))).alias("_word")).join(lexicon, "_word")
    edge = r"[\p{L}\p{N}_]"
    pattern = F.concat(F.lit(f"(?<!{edge})\\Q"), F.replace("_term", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(f"\\E(?!{edge})"))
    phrases = met.where("_term != _word").select("_text_id", "_term").join(texts.dropDuplicates(["_text_id"]), "_text_id")
    found = met.where("_term = _word").select("_text_id").unionByName(phrases.where(F.regexp_like("_text", pattern)).select("_text_id"))
    return df.join(found.distinct(), F.sha2(column, 256) == F.col("_text_id"), "left_semi")


def drop_duplicate_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Remove identical rows (or rows equal on ``subset``); NULL equals NULL.

    Rows are dealt by their values before they are compared. Few rows of a table repeat, so comparing them in the
    tasks that read it would only keep nearly all of a file's rows in memory.
    """
    return df.repartition(*(subset or df.columns)).dropDuplicates(subset)


def count_duplicates(df: DataFrame, by: list[str] | None = None, cols: list[str] | None = None) -> DataFrame:
    """Rows beyond the first of each group of identical rows, optionally per ``by`` group.

    Grouping treats NULL as equal to NULL, like pandas ``duplicated``. Rows
    are dealt by their values before they are counted (see drop_duplicate_rows).
    """
    cols = cols or df.columns
    by = by or []
    keys = list(dict.fromkeys(by + cols))
    groups = df.repartition(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return groups.groupBy(*by).agg(F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("duplicates"))


def drop_incomplete(df: DataFrame, subset: list[str] | None = None, empty_text: bool = False) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of ``subset``; optionally empty text too."""
    out = df.na.drop("any", subset=subset)
    if empty_text:
        for name, dtype in out.select(*(subset or out.columns)).dtypes:
            if dtype == "string":
                out = out.where(F.length(F.col(name)) > 0)
    return out


def binarize(score: str | Column, t: float) -> Column:
    """1 where score > t strictly, else 0 (NULL stays NULL)."""
    return (_c(score) > F.lit(t)).cast("int")


def map_labels(c: str | Column, mapping: dict, default=0) -> Column:
    """Map listed values; anything else (NULL included) becomes ``default``."""
    expr = None
    for k, v in mapping.items():
        expr = (F.when(_c(c) == F.lit(k), F.lit(v)) if expr is None else expr.when(_c(c) == F.lit(k), F.lit(v)))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


# ---- joins -------------------------------------------------------------------

def join_chain(base: DataFrame, steps: list[tuple[DataFrame, str | list[str] | Column]], how: str = "inner") -> DataFrame:
    """Multi-way equi-join, each step ``(table, on)``; Catalyst and AQE choose the algorithm."""
    return reduce(lambda acc, step: acc.join(step[0], step[1], how), steps, base)


def anti_join(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """Rows with no match."""
    return df.join(other, on, "left_anti")


def scalar_lookup(df: DataFrame, other: DataFrame, key: str | list[str], value: str, alias: str | None = None) -> DataFrame:
    """Correlated scalar subquery: no match gives NULL, several matches fail the job."""
    keys = [key] if isinstance(key, str) else key
    asked = other.join(df.select(*keys), keys, "left_semi")
    agg = asked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_matches"), F.first(value).alias(alias or value))
    checked = agg.withColumn(
        "_ok", F.when(F.col("_matches") > 1, F.raise_error(F.lit("scalar subquery returned more than one row")))
        .otherwise(F.lit(True))
    ).where(F.col("_ok")).drop("_ok", "_matches")
    return df.join(checked, keys, "left")


def bridge_join(left: DataFrame, bridge: DataFrame, right: DataFrame,
                left_on: tuple[str, str], right_on: tuple[str, str]) -> DataFrame:
    """Many-to-many join through a bridge table: two equi-joins."""
    step = left.join(bridge, left[left_on[0]] == bridge[left_on[1]], "inner")
    return step.join(right, step[right_on[0]] == right[right_on[1]], "inner")


# ---- sorts, limits, ranks, unions --------------------------------------------

def head_tail(df: DataFrame, order: list[Column], n: int, reverse: list[Column] | None = None) -> DataFrame:
    """First ``n`` rows in ``order``; with ``reverse`` (the opposite order) the last ``n``, returned in ``order``."""
    if reverse is None:
        return df.orderBy(*order).limit(n)
    return df.orderBy(*reverse).limit(n).orderBy(*order)


def top_k_per_group(df: DataFrame, group: list[str], by: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """Top ``k`` rows per group by ``row_number``; Spark pushes the limit into each window (WindowGroupLimit)."""
    w = Window.partitionBy(*group).orderBy(*by)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def rank_rows(df: DataFrame, by: list[Column], rank_name: str = "rank", group: list[str] | None = None) -> DataFrame:
    """1-based rank (row_number) by the given order, per group when given.

    Without a group the rank is global: it is computed by range partitioning
    (:func:`strata.operators.ordering.assign_ids`), never by a window that
    would pull every row into one task. ``by`` should end with a unique key.
    """
    if group:
        return df.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group).orderBy(*by)))
    from strata.operators.ordering import assign_ids

    return assign_ids(df, by, start=1, name=rank_name)


def append_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT ... SELECT`` with a column list: omitted columns become NULL."""
    return df.unionByName(rows, allowMissingColumns=True)
