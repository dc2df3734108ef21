"""Star-schema building blocks and the data-product questions asked of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.scalar import guarded_ratio
from strata.operators.relational import filter_contains, join_chain


def build_fact(base: DataFrame, lookups: list[tuple[DataFrame, str]], cols: list[str | Column]) -> DataFrame:
    """Inner-join the grain table to each lookup on its key; rows with a dangling reference drop out."""
    return join_chain(base, lookups).select(*cols)


def build_dimension(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Projection with renames: ``{output_name: source_column}``."""
    return df.select(*[F.col(src).alias(out) for out, src in cols.items()])


def build_counted_dimension(df: DataFrame, child: DataFrame, key: str, child_key: str, name: str) -> DataFrame:
    """Parent rows that have children, each with its number of distinct child keys.

    The child is aggregated first (partial aggregation before the shuffle),
    then inner-joined, so parents without children are absent.
    """
    counts = child.groupBy(key).agg(F.countDistinct(child_key).alias(name))
    return df.join(counts, key, "inner")


def top_participants(product: DataFrame, entity: str, measure: str, k: int = 5,
                     scopes: dict[str, Column | None] | None = None, extra: list[str] | None = None) -> DataFrame:
    """Per scope, the ``k`` entities with the most distinct ``measure`` values; ties to the smaller entity.

    ``scopes`` maps a scope name to a row filter (None = every row). Every
    scope is tagged in one pass (an explode of matching scope names), so the
    product is scanned once.
    """
    scopes = scopes or {"all": None}
    tags = F.filter(F.array(*[F.when(cond if cond is not None else F.lit(True), F.lit(name))
                              for name, cond in scopes.items()]), lambda s: s.isNotNull())
    tagged = product.select(F.explode(tags).alias("scope"), entity, measure, *(extra or []))
    counts = tagged.groupBy("scope", entity, *(extra or [])).agg(F.countDistinct(measure).alias("_count"))
    w = Window.partitionBy("scope").orderBy(F.desc("_count"), F.asc(entity))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def ratio_over_time(product: DataFrame, period: str, column: str, numerator: str, denominator: str,
                    scopes: dict[str, Column | None] | None = None) -> DataFrame:
    """Per period and scope: rows equal to ``numerator``, to ``denominator``, and their guarded ratio."""
    scopes = scopes or {"all": None}
    tags = F.filter(F.array(*[F.when(cond if cond is not None else F.lit(True), F.lit(name))
                              for name, cond in scopes.items()]), lambda s: s.isNotNull())
    tagged = product.select(F.explode(tags).alias("scope"), period, column)
    counts = tagged.groupBy(period, "scope").agg(
        F.count_if(F.col(column) == F.lit(numerator)).alias(numerator),
        F.count_if(F.col(column) == F.lit(denominator)).alias(denominator),
    )
    return counts.withColumn("ratio", guarded_ratio(numerator, denominator))


def children_over_time(product: DataFrame, parent: str, cols: list[str]) -> DataFrame:
    """One row per parent with its attributes, in parent order."""
    return product.select(parent, *cols).dropDuplicates([parent]).orderBy(parent)


def mentions_over_time(product: DataFrame, period: str, text: str, term: str, child: str, name: str) -> DataFrame:
    """Per period, distinct children whose ``text`` contains ``term`` (case-sensitive)."""
    return (filter_contains(product, text, term)
            .groupBy(period).agg(F.countDistinct(child).alias(name)))
