"""Nested documents as rows: path lookups, projections, document mutations, and
parent/child hierarchies.

Predicates are ordinary Spark Columns built with :func:`path`; a missing
sub-document or an out-of-range array position yields NULL, so it never
matches a comparison and never raises.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.relational import append_rows


def path(dotted: str) -> Column:
    """Column for a dotted path where numeric parts are zero-based array positions: ``a.0.b``."""
    parts = dotted.split(".")
    c = F.col(f"`{parts[0]}`")
    for p in parts[1:]:
        c = F.get(c, int(p)) if p.isdigit() else c.getField(p)
    return c


def find(df: DataFrame, cond: Column, fields: list[str | Column] | None = None,
         sort: list[Column] | None = None, limit: int | None = None) -> DataFrame:
    """Filter, project, sort and limit, like a document-store find()."""
    out = df.where(cond)
    if sort:
        out = out.orderBy(*sort)
    if limit is not None:
        out = out.limit(limit)
    return out.select(*fields) if fields else out


def project_paths(df: DataFrame, paths: dict[str, list[str]] | list[str]) -> list[Column]:
    """Columns keeping sub-documents in their original shape.

    A list keeps whole top-level fields; a dict maps a top-level field to the
    leaves kept inside it (``{"position": ["coordinates"]}`` keeps a struct
    holding only ``coordinates``).
    """
    if isinstance(paths, list):
        return [F.col(f"`{p}`") for p in paths]
    cols = []
    for top, leaves in paths.items():
        if not leaves:
            cols.append(F.col(f"`{top}`"))
        else:
            inner = F.struct(*[F.col(f"`{top}`").getField(leaf).alias(leaf) for leaf in leaves])
            cols.append(F.when(F.col(f"`{top}`").isNotNull(), inner).alias(top))
    return cols


def within_box(point: Column, lon: tuple[float, float], lat: tuple[float, float]) -> Column:
    """Exclusive bounding box on a ``[lon, lat]`` array; short arrays and NULL never match."""
    x, y = F.get(point, 0), F.get(point, 1)
    return (x > lon[0]) & (x < lon[1]) & (y > lat[0]) & (y < lat[1])


def insert_documents(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Add documents whose fields differ from the collection's; absent fields are NULL."""
    return append_rows(df, docs)


def nth_smallest_id(df: DataFrame, id_col: str = "_id", n: int = 1):
    """The n-th smallest id (a top-n, never a full sort), or None."""
    rows = df.select(id_col).where(F.col(id_col).isNotNull()).orderBy(id_col).limit(n).collect()
    return rows[n - 1][0] if len(rows) >= n else None


def _rewritten(doc: Column | None, kind: T.DataType | None, steps: list[str], hit: Column,
               change: Callable[[Column | None, T.DataType | None], Column]) -> Column:
    """``doc`` with ``change`` made where ``steps`` lead. Where ``hit`` holds, structs absent on the way are
    created, with only the field that leads on; other rows stay as they are."""
    if not steps:
        return change(doc, kind)
    step, rest = steps[0], steps[1:]
    if isinstance(kind, T.ArrayType):
        return F.transform(doc, lambda v, i: F.when(i == int(step), _rewritten(v, kind.elementType, rest, hit, change)).otherwise(v))
    if kind is None:
        return F.when(hit, F.struct(_rewritten(None, None, rest, hit, change).alias(step)))
    there = F.coalesce(doc, F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in kind]))
    old = (there.getField(step), kind[step].dataType) if step in kind.names else (None, None)
    return F.when(hit | doc.isNotNull(), there.withField(f"`{step}`", _rewritten(*old, rest, hit, change)))


def _change_at(df: DataFrame, cond: Column, place: str, change: Callable[[Column | None, T.DataType | None], Column]) -> DataFrame:
    hit = F.coalesce(cond, F.lit(False))
    top, *rest = [place] if place in df.columns else place.split(".")
    old = (F.col(f"`{top}`"), df.schema[top].dataType) if top in df.columns else (None, None)
    keep = lambda was, kind: F.when(hit, change(was, kind)) if was is None else F.when(hit, change(was, kind)).otherwise(was)
    return df.withColumn(top, _rewritten(*old, rest, hit, keep))


def set_fields(df: DataFrame, cond: Column, sets: dict[str, Column]) -> DataFrame:
    """``$set`` on every match. Names may be paths such as ``a.0.b``, where a number is a position in an array.

    Absent fields and structs on the way are created (NULL elsewhere); an array position that isn't there
    stays absent. All else in the document keeps its value and place.
    """
    for name, value in sets.items():
        df = _change_at(df, cond, name, lambda was, kind: value)
    return df


def push_value(df: DataFrame, cond: Column, field: str, value) -> DataFrame:
    """Append to an array on matching documents, creating the array when it is missing. ``field`` may be a
    path, as for :func:`set_fields`."""
    value = value if isinstance(value, Column) else F.lit(value)

    def append(was: Column | None, kind: T.DataType | None) -> Column:
        if was is None:
            return F.array(value)
        return F.array_append(F.coalesce(was, F.array().cast(kind)), value.cast(kind.elementType))

    return _change_at(df, cond, field, append)


def delete_documents(df: DataFrame, cond: Column) -> DataFrame:
    """Delete matching documents; documents lacking the tested path (NULL predicate) stay."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def duplicate_groups(df: DataFrame, id_col: str = "_id", extra: list[str] | None = None) -> DataFrame:
    """Groups of documents equal in every field but the id (nested values compared whole, NULL = NULL).

    One row per group of two or more: the smallest id, the group size and the
    requested fields of the group. Grouping on the nested columns hashes them
    whole, so no pairwise comparison is formed.
    """
    fields = [c for c in df.columns if c != id_col]
    groups = df.groupBy(*[F.col(f"`{c}`") for c in fields]).agg(
        F.min(id_col).alias("keep_id"), F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select("keep_id", *(extra or []), "copies")


# ---- hierarchies ----------------------------------------------------------------

def nest_children(parent: DataFrame, child: DataFrame, parent_key: str, child_fk: str, name: str,
                  fields: list[str], order: str) -> DataFrame:
    """Each parent with its children as a sorted array of structs; childless parents get an empty array.

    Children are aggregated per parent key first (so a parent with many
    children is one grouped row), then left-joined to the parents; children
    whose parent does not exist drop out in the join.
    """
    packed = child.groupBy(F.col(child_fk).alias("_pk")).agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in [order] + [f for f in fields if f != order]])))
        .alias("_kids"))
    ordered = F.transform(F.col("_kids"), lambda k: F.struct(*[k[f].alias(f) for f in fields]))
    empty = F.array().cast(f"array<struct<{','.join(f'{f}:{child.schema[f].dataType.simpleString()}' for f in fields)}>>")
    return (parent.join(packed, parent[parent_key] == F.col("_pk"), "left")
            .withColumn(name, F.coalesce(ordered, empty)).drop("_pk", "_kids"))


def linked_children(bridge: DataFrame, child: DataFrame, bridge_keys: tuple[str, str], child_key: str) -> DataFrame:
    """Each child once for every parent (column ``_p``) that the bridge links it to."""
    pairs = bridge.select(F.col(bridge_keys[0]).alias("_p"), F.col(bridge_keys[1]).alias("_c")).distinct()
    return pairs.join(child, F.col("_c") == child[child_key], "inner")


def nest_via_bridge(parent: DataFrame, bridge: DataFrame, child: DataFrame, parent_key: str,
                    bridge_keys: tuple[str, str], child_key: str, name: str, fields: list[str]) -> DataFrame:
    """Copy each child under every parent the bridge links it to (distinct pairs, existing children only)."""
    return nest_children(parent, linked_children(bridge, child, bridge_keys, child_key), parent_key, "_p", name, fields, child_key)


def count_nested(parent: DataFrame, child: DataFrame, parent_key: str, child_fk: str, label: str) -> DataFrame:
    """Parents, their children and childless parents of the collection :func:`nest_children` would build.

    Children are counted per parent, so no array is built.
    """
    counts = child.groupBy(F.col(child_fk).alias("_pk")).agg(F.count(F.lit(1)).alias("_kids"))
    joined = parent.select(parent_key).join(counts, F.col(parent_key) == F.col("_pk"), "left")
    return joined.agg(F.lit(label).alias("collection"), F.count(F.lit(1)).alias("parents"),
                      F.coalesce(F.sum("_kids"), F.lit(0)).cast("long").alias("children"),
                      F.count_if(F.col("_kids").isNull()).alias("childless"))
