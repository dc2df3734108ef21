"""Table mutation and type-2 history on immutable files.

Parquet tables have no UPDATE, DELETE or MERGE, so each operator returns the
next state of the table as a DataFrame; callers write it to a new location.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.scalar import shift_time


def update_where(df: DataFrame, cond: Column, sets: dict[str, Column]) -> DataFrame:
    """Conditional assignment; rows where ``cond`` is NULL keep their values."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in sets.items()})


def _unique_source(src: DataFrame, on: list[str], what: str) -> DataFrame:
    """Fail when ``src`` holds a key twice: a write-back must match at most one source row.

    The check is a grouped count (partial aggregation, so a hot key costs one
    row per task) run before the write-back is planned.
    """
    if src.groupBy(*on).count().where(F.col("count") > 1).limit(1).count() > 0:
        raise ValueError(f"duplicate source key in {what}")
    return src


def _match(df: DataFrame, src: DataFrame, on: list[str], cols: dict[str, str], what: str) -> DataFrame:
    source = _unique_source(src.select(*on, *cols.values()), on, what)
    renamed = source.select(*on, *[F.col(s).alias(f"_new_{t}") for t, s in cols.items()]).withColumn("_matched", F.lit(True))
    return df.join(renamed, on, "left")


def update_from(df: DataFrame, src: DataFrame, on: list[str], sets: dict[str, str]) -> DataFrame:
    """Matched rows take the source values; unmatched rows keep theirs."""
    joined = _match(df, src, on, sets, "update_from")
    out = joined.withColumns({t: F.when(F.col("_matched"), F.col(f"_new_{t}")).otherwise(F.col(t)) for t in sets})
    return out.select(*df.columns)


def overwrite_from(df: DataFrame, src: DataFrame, on: list[str], sets: dict[str, str]) -> DataFrame:
    """Every row takes the source value; rows with no source row become NULL."""
    joined = _match(df, src, on, sets, "overwrite_from")
    return joined.withColumns({t: F.col(f"_new_{t}") for t in sets}).select(*df.columns)


def fill_missing_from(df: DataFrame, src: DataFrame, on: list[str], cols: dict[str, str]) -> DataFrame:
    """Only NULL cells take the source value."""
    joined = _match(df, src, on, cols, "fill_missing_from")
    return joined.withColumns({t: F.coalesce(F.col(t), F.col(f"_new_{t}")) for t in cols}).select(*df.columns)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Delete rows where ``cond`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def alter_columns(df: DataFrame, add: dict[str, str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Add typed NULL columns that are absent (present ones are left alone); drop columns."""
    out = df
    for name, dtype in (add or {}).items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast(dtype))
    if drop:
        out = out.drop(*drop)
    return out


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per key (last write wins).

    ``max_by`` over a struct is a hash aggregate with map-side partial
    aggregation: each task keeps one row per key before the shuffle, so a hot
    key costs one row per task, not all its rows in one task.
    """
    others = [c for c in df.columns if c not in key]
    ordering = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])
    packed = F.struct(*[F.col(c) for c in others])
    return (df.groupBy(*key).agg(F.max_by(packed, ordering).alias("_row"))
            .select(*key, *[F.col(f"_row.{c}").alias(c) for c in others])
            .select(*df.columns))


def upsert_by_key(df: DataFrame, new: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Write whole records by key; the record with the greatest ``order`` wins."""
    return latest_per_key(df.unionByName(new), key, order)


# ---- type-2 history ------------------------------------------------------------

def _opens(current: Column, row: Column, tracked: list[str]) -> Column:
    """A row opens a version when it fills a tracked value that the current version lacks."""
    cond = F.lit(False)
    for c in tracked:
        cond = cond | (row[c].isNotNull() & current[c].isNull())
    return cond


def fold_versions(rows: Column, tracked: list[str]) -> Column:
    """Fold a time-ordered array of rows into the versions it opens.

    The first row always opens a version; each later row opens one only when
    it fills a tracked value that the latest version lacks. The fold is a
    native higher-order function, evaluated per key inside the JVM.
    """
    first = F.slice(rows, 1, 1)
    rest = F.slice(rows, 2, F.greatest(F.size(rows) - 1, F.lit(1)))
    rest = F.when(F.size(rows) > 1, rest).otherwise(F.slice(rows, 1, 0))
    return F.aggregate(rest, first, lambda acc, r: F.when(
        _opens(F.element_at(acc, -1), r, tracked), F.array_append(acc, r)).otherwise(acc))


def history_rows(versions: Column, time_field: str, step_back: str = "INTERVAL 1 SECOND") -> Column:
    """Give each version its validity: effective = its time, discontinue = next one's time minus one
    second (NULL for the latest), status_flag true only for the latest."""
    n = F.size(versions)
    return F.transform(versions, lambda v, i: v.withField("effective_time", v[time_field])
                       .withField("discontinue_time", F.when(i + 1 < n, F.element_at(versions, i + 2)[time_field]
                                                            - F.expr(step_back)))
                       .withField("status_flag", i + 1 == n))


def scd2_merge(history: DataFrame | None, staging: DataFrame, key: str, tracked: list[str], time_col: str,
               columns: list[str]) -> DataFrame:
    """Merge staging rows into a type-2 history.

    The versions of each key in ``staging`` are folded anew with its staging rows, in time order
    (:func:`fold_versions`), so late rows land in their place and merging the same rows again changes nothing.
    Other keys keep their versions. A history holds no rows that opened no version; where a late row would
    turn such a row into a version, only a history kept with its loads (:class:`HistoryStore`) has it.
    """
    payload = [c for c in columns if c != key]
    rows = staging.select(*columns)
    if history is not None:
        touched = staging.select(key).distinct()
        rows = rows.unionByName(history.join(touched, key, "left_semi").select(*columns))
    row_struct = F.struct(*[F.col(c) for c in [time_col] + [p for p in payload if p != time_col]])
    grouped = rows.dropDuplicates([key, time_col]).groupBy(key).agg(F.array_sort(F.collect_list(row_struct)).alias("_rows"))
    versions = grouped.select(key, F.explode(history_rows(fold_versions(F.col("_rows"), tracked), time_col)).alias("v"))
    new_rows = versions.select(key, *[F.col(f"v.{c}").alias(c) for c in payload],
                               "v.effective_time", "v.discontinue_time", "v.status_flag")
    if history is None:
        return new_rows
    return history.join(touched, key, "left_anti").select(*history.columns).unionByName(new_rows.select(*history.columns))


def pending_changes(history: DataFrame | None, staging: DataFrame, key: str, tracked: list[str],
                    time_col: str) -> DataFrame:
    """Keys whose staging rows would open at least one new version (new keys included)."""
    staged = staging.select(key, time_col, *tracked).dropDuplicates([key, time_col])
    if history is None:
        return staged.select(key).distinct()
    current = history.where(F.col("status_flag")).select(
        key, F.col("effective_time").alias("_cur_time"), *[F.col(c).alias(f"_cur_{c}") for c in tracked])
    joined = staged.join(current, key, "left").where(
        F.col("_cur_time").isNull() | (F.col(time_col) > F.col("_cur_time")))
    rows = F.struct(*[F.col(c) for c in [time_col] + tracked])
    seed = F.struct(F.col("_cur_time").alias(time_col), *[F.col(f"_cur_{c}").alias(c) for c in tracked])
    grouped = joined.groupBy(key).agg(F.array_sort(F.collect_list(rows)).alias("_rows"),
                                      F.first(seed, ignorenulls=True).alias("_seed"),
                                      F.max(F.col("_cur_time").isNotNull()).alias("_known"))
    folded = grouped.select(key, F.when(F.col("_known"), F.concat(F.array("_seed"), F.col("_rows")))
                            .otherwise(F.col("_rows")).alias("_rows"), "_known")
    n_new = F.size(fold_versions(F.col("_rows"), tracked)) - F.when(F.col("_known"), 1).otherwise(0)
    return folded.where(n_new > 0).select(key)


def changed_values(current: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Rows of ``values`` that differ from the key's row in ``current``; keys without one are left out."""
    old = current.select(key, *[F.col(c).alias(f"_old_{c}") for c in values.columns if c != key])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in values.columns if c != key])
    return values.join(old, key).where(~same).select(*values.columns)


def publish_values(history: DataFrame, values: DataFrame, key: str, now: Column) -> DataFrame:
    """A type-2 history in which new values are in force from ``now`` on.

    Where a key's current version differs from its row of ``values``, it ends a second before ``now`` and a
    copy with the new values follows it. Other versions stay, so publishing the same values again changes
    nothing. ``values`` may hold each key once; keys unknown to the history are ignored.
    """
    changes = changed_values(history.where("status_flag"), _unique_source(values, [key], "publish_values"), key)
    sets = [c for c in values.columns if c != key]
    joined = history.join(changes.select(key, F.struct(*sets).alias("_new")), key, "left")
    old = F.struct(*history.columns)
    ended = old.withField("discontinue_time", shift_time(now, -1, "SECOND")).withField("status_flag", F.lit(False))
    opened = old.withField("effective_time", now)
    for c in sets:
        opened = opened.withField(c, F.col(f"_new.{c}"))
    changed = F.col("status_flag") & F.col("_new").isNotNull()
    versions = F.when(changed, F.array(ended, opened)).otherwise(F.array(old))
    return joined.select(F.explode(versions).alias("v")).select("v.*")
