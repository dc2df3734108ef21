"""Incremental jobs on Structured Streaming: the file source feeds micro-batches,
``foreachBatch`` folds each one into a target table, and the checkpoint
records which files were consumed.

Exactly-once without a transactional table format, at a cost proportional
to the batch rather than to the table: each micro-batch writes only its own
aggregated delta, ``<target>/delta/v=<batch id>``, overwriting it when the
batch is replayed after a crash (same id and same input, as the checkpoint
guarantees). The table is the combination of the newest snapshot and the
deltas after it; every ``compact_every`` batches the combination is written
as a new snapshot, so reads never scan more than that many deltas.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators import tables as M
from strata.session import stable_location


# ---- delta-versioned target ----------------------------------------------------------

def _versions(spark: SparkSession, folder: str) -> list[int]:
    """Committed versions under a folder (those with a _SUCCESS marker), oldest first."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[2:]))
    return sorted(found)


def read_target(spark: SparkSession, target: str, schema: StructType | str,
                combine: Callable[[DataFrame], DataFrame], upto: int | None = None) -> DataFrame:
    """The table as of batch ``upto`` (default: all committed batches): newest snapshot plus later deltas."""
    snaps = [v for v in _versions(spark, f"{target}/snapshot") if upto is None or v <= upto]
    base = snaps[-1] if snaps else -1
    deltas = [v for v in _versions(spark, f"{target}/delta") if v > base and (upto is None or v <= upto)]
    parts = ([spark.read.schema(schema).parquet(f"{target}/snapshot/v={base:012d}")] if snaps else [])
    if deltas:
        parts.append(spark.read.schema(schema).parquet(*[f"{target}/delta/v={v:012d}" for v in deltas]))
    if not parts:
        return spark.createDataFrame([], schema)
    return combine(reduce(DataFrame.unionByName, parts))


def fold_batches(target: str, schema: StructType | str, delta: Callable[[DataFrame, int], DataFrame],
                 combine: Callable[[DataFrame], DataFrame], compact_every: int = 20) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function: write ``delta(batch, batch_id)`` as that batch's version, compacting now and then."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta(batch, batch_id).write.mode("overwrite").parquet(f"{target}/delta/v={batch_id:012d}")
        if (batch_id + 1) % compact_every == 0:
            state = read_target(spark, target, schema, combine, upto=batch_id)
            state.write.mode("overwrite").parquet(f"{target}/snapshot/v={batch_id:012d}")
    return run


def run_stream(spark: SparkSession, source: str, schema: StructType | str, checkpoint: str,
               batch_fn: Callable[[DataFrame, int], None], transform: Callable[[DataFrame], DataFrame] | None = None,
               max_files: int | None = None) -> None:
    """Consume everything available under ``source`` (a folder or glob), then stop."""
    stream = spark.readStream.schema(schema)
    if max_files:
        stream = stream.option("maxFilesPerTrigger", max_files)
    df = stream.parquet(source)
    if transform is not None:
        df = transform(df)
    query = (df.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def table_glob(folder: str, name: str) -> str:
    """A glob naming one table file, so the file stream source can watch it like a folder."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


# ---- appearances per actor and capacity --------------------------------------------

APPEARANCE_SCHEMA = ("appearance_id bigint, actor_id bigint, role string, capacity string, is_voice_role boolean, "
                     "segment_id bigint")
_SEGMENT_COUNTS = "actor_id bigint, capacity string, segment_id bigint, appearances bigint"


def _segment_counts(batch: DataFrame, batch_id: int) -> DataFrame:
    return batch.groupBy("actor_id", "capacity", "segment_id").agg(F.count(F.lit(1)).alias("appearances"))


def _sum_segment_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("actor_id", "capacity", "segment_id").agg(F.sum("appearances").alias("appearances"))


def appearance_counts_stream(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None,
                             compact_every: int = 20) -> DataFrame:
    """Running appearances and distinct segments per (actor, capacity); NULL capacity is its own group.

    Each batch adds its counts per (actor, capacity, segment); the distinct
    segment count is read off the combined counts.
    """
    target = f"{state_dir}/target"
    run_stream(spark, source, APPEARANCE_SCHEMA, f"{state_dir}/checkpoint",
               fold_batches(target, _SEGMENT_COUNTS, _segment_counts, _sum_segment_counts, compact_every), max_files=max_files)
    state = read_target(spark, target, _SEGMENT_COUNTS, _sum_segment_counts)
    return state.groupBy("actor_id", "capacity").agg(F.sum("appearances").cast("long").alias("appearances"),
                                                     F.count(F.lit(1)).alias("segments"))


# ---- current state of the city table ------------------------------------------------

CITY_SCHEMA = ("city_id bigint, name string, country_code string, district string, population bigint, "
               "livability string, data_source string, load_time timestamp")


_CITY_COLUMNS = [c.split()[0] for c in CITY_SCHEMA.split(", ")]


def _latest_city(df: DataFrame) -> DataFrame:
    return M.latest_per_key(df.select(*_CITY_COLUMNS), ["city_id"], ["load_time"])


def _batch_latest(batch: DataFrame, batch_id: int) -> DataFrame:
    return _latest_city(batch)


def city_upsert_stream(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None,
                       compact_every: int = 20) -> DataFrame:
    """Upsert each micro-batch into a table keyed by city_id; the greatest load_time wins, so late rows
    and repeats never overwrite newer data (the batch keeps its latest row per city; the table is the
    latest over snapshot and batches)."""
    target = f"{state_dir}/target"
    run_stream(spark, source, CITY_SCHEMA, f"{state_dir}/checkpoint",
               fold_batches(target, CITY_SCHEMA, _batch_latest, _latest_city, compact_every), max_files=max_files)
    return read_target(spark, target, CITY_SCHEMA, _latest_city)


# ---- daily repository activity -----------------------------------------------------------

EVENT_SCHEMA = ("row_index bigint, repo_id bigint, repo_name string, event_type string, event_datetime string, "
                "data_collection_date string, contributor_name string, pr_merge_status string")
_DAILY = "day date, repo_id bigint, event_type string, events bigint"


def _sum_daily(df: DataFrame) -> DataFrame:
    return df.groupBy("day", "repo_id", "event_type").agg(F.sum("events").cast("long").alias("events"))


def daily_activity_stream(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None,
                          compact_every: int = 20) -> DataFrame:
    """Events per UTC day, repository and event type from cleaned rows.

    Copies of a row (same row_index) are dropped by streaming de-duplication
    (its state lives in the checkpoint, so copies in later micro-batches are
    still recognised); there is no watermark, because late rows must still
    count in their own day. Rows that fail cleaning are written to a
    quarantine folder per batch, with the reason.
    """
    from strata.plans.repo import clean_events

    target = f"{state_dir}/target"
    quarantine = f"{state_dir}/quarantine"

    def delta(batch: DataFrame, batch_id: int) -> DataFrame:
        clean, bad = clean_events(batch)
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        day = F.to_date(F.col("event_time"))
        return clean.groupBy(day.alias("day"), "repo_id", "event_type").agg(F.count(F.lit(1)).alias("events"))

    run_stream(spark, source, EVENT_SCHEMA, f"{state_dir}/checkpoint", fold_batches(target, _DAILY, delta, _sum_daily, compact_every),
               transform=lambda df: df.dropDuplicates(["row_index"]), max_files=max_files)
    return read_target(spark, target, _DAILY, _sum_daily)


# ---- jobs over a folder of tables ---------------------------------------------------------

# Bumped whenever the layout of a stream's target changes, so old state is never misread.
STATE_LAYOUT = "deltas-1"


def _state_dir(spark: SparkSession, name: str, folder: str, table: str) -> str:
    """A state folder that stays the same for the same input, so a rerun resumes from its checkpoint.

    A table kept as one file is rewritten in place when it grows, which a stream over the folder would take for
    a file it has read; so the file's size and time are part of the key, and a rewritten table is read anew.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{table}.parquet")
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    version = f"{status.getLen()}-{status.getModificationTime()}" if status.isFile() else ""
    digest = hashlib.sha1(f"{status.getPath()} {version}".encode()).hexdigest()[:16]
    return stable_location(spark, f"streams/{STATE_LAYOUT}/{name}/{digest}")


def actor_appearance_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Appearances and distinct segments per actor and capacity, consumed as a stream of appearance files."""
    return appearance_counts_stream(spark, table_glob(folder, "appearances"),
                                    _state_dir(spark, "actor_appearance", folder, "appearances"))


def city_loads_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current city table maintained by upserting streamed load files."""
    return city_upsert_stream(spark, table_glob(folder, "city_loads"), _state_dir(spark, "city_upsert", folder, "city_loads"))


def daily_repo_activity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Daily event counts per repository and type maintained from streamed export files."""
    return daily_activity_stream(spark, table_glob(folder, "repo_events"), _state_dir(spark, "daily_activity", folder, "repo_events"))


# ---- reference SQL (the batch answer each stream must converge to) -----------------------

ACTOR_APPEARANCE_STREAM_SQL = """
  SELECT actor_id, capacity, count(*) AS appearances, count(DISTINCT segment_id) AS segments
  FROM appearances GROUP BY actor_id, capacity
"""


def _daily_sql() -> str:
    from strata.plans.repo import REPO_EVENTS_CLEAN_SQL

    return (f"SELECT CAST(event_time AS DATE) AS day, repo_id, event_type, count(*) AS events "
            f"FROM ({REPO_EVENTS_CLEAN_SQL}) GROUP BY 1, 2, 3")


def _city_sql() -> str:
    from strata.plans.city import CITY_CURRENT_STATE_SQL

    return CITY_CURRENT_STATE_SQL


DAILY_REPO_ACTIVITY_STREAM_SQL = _daily_sql()
CITY_LOADS_STREAM_UPSERT_SQL = _city_sql()
