"""Activity-log analytics: cleaning raw event exports, busiest projects, periods,
contributors and acceptance rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.scalar import OFFSET_TIME_PATTERN, parse_utc, percent_rounded
from strata.operators.relational import drop_duplicate_rows


def clean_activity(raw: DataFrame, required: list[str], ts: str, out_ts: str = "event_time",
                   required_when: dict[str, tuple[Column, list[str]]] | None = None,
                   keep: list[str] | None = None, distinct: bool = False) -> tuple[DataFrame, DataFrame]:
    """De-duplicate, drop incomplete rows, parse times, in that order; returns (clean, quarantined).

    1. exact repeated rows are dropped (every column compared, NULL equal to NULL), unless ``raw`` is ``distinct``;
    2. rows with NULL or empty text in a required column are dropped, with
       extra required columns for rows matching a condition (``required_when``);
    3. ``ts`` (local time with an offset) is parsed to UTC; rows that do not
       fit the pattern go to the quarantine with a reason instead of the output.
    """
    deduped = raw if distinct else drop_duplicate_rows(raw)
    types = dict(deduped.dtypes)

    def present(c: str) -> Column:
        ok = F.col(c).isNotNull()
        return ok & (F.length(F.col(c)) > 0) if types[c] == "string" else ok

    complete = F.lit(True)
    for c in required:
        complete = complete & present(c)
    for _, (cond, cols) in (required_when or {}).items():
        extra = F.lit(True)
        for c in cols:
            extra = extra & present(c)
        complete = complete & (~F.coalesce(cond, F.lit(False)) | extra)
    kept = deduped.where(complete).withColumn(out_ts, parse_utc(ts))
    clean = kept.where(F.col(out_ts).isNotNull())
    quarantined = kept.where(F.col(out_ts).isNull()).withColumn(
        "reason", F.when(~F.col(ts).rlike(OFFSET_TIME_PATTERN), F.lit(f"{ts} does not match yyyy-MM-dd HH:mm:ss+hh:mm"))
        .otherwise(F.lit(f"{ts} is not a valid time")))
    if keep:
        clean = clean.select(*keep)
    return clean, quarantined


def busiest(df: DataFrame, group: list[str], entity: str, ts: str) -> DataFrame:
    """Per group, the entity with most rows (ties to the smaller entity) with its count, first and last time."""
    counts = df.groupBy(*group, entity).agg(F.count(F.lit(1)).alias("events"), F.min(ts).alias("first_event"),
                                            F.max(ts).alias("last_event"))
    w = Window.partitionBy(*group).orderBy(F.desc("events"), F.asc(entity))
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def rows_of_busiest(df: DataFrame, group: list[str], entity: str, ts: str) -> DataFrame:
    """Rows belonging to their group's busiest entity; the pick (one row per group) is broadcast."""
    picks = busiest(df, group, entity, ts).select(*group, entity)
    return df.join(F.broadcast(picks), group + [entity], "left_semi")


def activity_by_period(df: DataFrame, group: list[str], period: Column, name: str) -> DataFrame:
    """Counts per group and period, ranked by count descending with ties to the earlier period."""
    counts = df.groupBy(*group, period.alias(name)).agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy(*group).orderBy(F.desc("events"), F.asc(name))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def top_contributors(df: DataFrame, who: str, k: int, scopes: dict[str, Column | None], count_name: str = "prs") -> DataFrame:
    """Per scope: the top ``k`` by rows (ties by name, binary order) and the scope's distinct contributors."""
    tags = F.filter(F.array(*[F.when(c if c is not None else F.lit(True), F.lit(s)) for s, c in scopes.items()]),
                    lambda s: s.isNotNull())
    tagged = df.select(F.explode(tags).alias("scope"), who)
    counts = tagged.groupBy("scope", who).agg(F.count(F.lit(1)).alias(count_name))
    totals = counts.groupBy("scope").agg(F.count(F.lit(1)).alias("contributors"))
    w = Window.partitionBy("scope").orderBy(F.desc(count_name), F.asc(who))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.join(totals, "scope", "inner")


def keep_active(counts: DataFrame, events: str, least: int = 3) -> DataFrame:
    """Contributors with at least ``least`` events. It reads their counts, not the events again."""
    return counts.where(F.col(events) >= least)


def acceptance_rates(df: DataFrame, who: str, accepted: Column) -> DataFrame:
    """Per contributor: total, accepted, not accepted, and percent accepted rounded half to even."""
    return (df.groupBy(who).agg(F.count(F.lit(1)).alias("total"), F.count_if(accepted).alias("merged"))
            .withColumn("unmerged", F.col("total") - F.col("merged"))
            .withColumn("percent", percent_rounded("merged", "total")))


def compare_cohorts(rates: DataFrame, who: str, volume: str, value: str, k: int = 5) -> DataFrame:
    """Unweighted mean of ``value`` for the ``k`` largest and the ``k`` smallest by ``volume`` (ties by name)."""
    top = rates.orderBy(F.desc(volume), F.asc(who)).limit(k).withColumn("cohort", F.lit("top"))
    bottom = rates.orderBy(F.asc(volume), F.asc(who)).limit(k).withColumn("cohort", F.lit("bottom"))
    both = top.unionByName(bottom)
    return both.groupBy("cohort").agg(F.count(F.lit(1)).alias("members"),
                                      F.avg(F.col(value).cast("double")).alias("mean_percent"))
