"""Streams fed file by file, stopped and restarted, converge to the batch answers."""

import os
import tempfile

from pyspark.sql import functions as F

from strata.plans import city, repo
from strata.streaming import jobs


def _split(df, folder, parts):
    """Write a table as several files in arrival order (made-up split of the real rows)."""
    numbered = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part-{p:03d}")
        numbered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(paths, source):
    """Move the written files into the watched folder one run at a time."""
    os.makedirs(source, exist_ok=True)
    for path in paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.rename(os.path.join(path, name), os.path.join(source, f"{os.path.basename(path)}-{name}"))


def _rows(df, key):
    cols = key + [c for c in df.columns if c not in key]
    return sorted((tuple((v is None, str(v)) for v in r) for r in df.select(*cols).collect()))


def test_city_upsert_restart(spark, data_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loads = city.city_loads(spark, data_dir)
    paths = _split(loads, os.path.join(work, "split"), 6)
    source = os.path.join(work, "source")
    state = os.path.join(work, "state")
    _feed(paths[:3], source)
    jobs.city_upsert_stream(spark, source, state, max_files=1, compact_every=2)
    _feed(paths[3:], source)
    got = jobs.city_upsert_stream(spark, source, state, max_files=1, compact_every=2)
    again = jobs.city_upsert_stream(spark, source, state, max_files=1, compact_every=2)
    assert os.listdir(os.path.join(state, "target", "snapshot"))
    want = city.current_state(loads)
    assert _rows(got, ["city_id"]) == _rows(want, ["city_id"])
    assert _rows(again, ["city_id"]) == _rows(want, ["city_id"])


def test_daily_activity_restart_counts_copies_once(spark, data_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = repo.raw_events(spark, data_dir)
    paths = _split(raw, os.path.join(work, "split"), 4)
    # The same rows delivered again later: copies with the same row_index must count once.
    copies = _split(raw.where(F.pmod("row_index", F.lit(5)) == 0), os.path.join(work, "copies"), 1)
    source = os.path.join(work, "source")
    _feed(paths[:2], source)
    jobs.daily_activity_stream(spark, source, os.path.join(work, "state"), max_files=1)
    _feed(paths[2:] + copies, source)
    got = jobs.daily_activity_stream(spark, source, os.path.join(work, "state"), max_files=1)
    clean = repo.cleaned(spark, data_dir)
    want = clean.groupBy(F.to_date("event_time").alias("day"), "repo_id", "event_type").agg(
        F.count(F.lit(1)).alias("events"))
    assert _rows(got, ["day", "repo_id", "event_type"]) == _rows(want, ["day", "repo_id", "event_type"])
    assert os.listdir(os.path.join(work, "state", "quarantine"))


def test_appearance_counts_restart(spark, data_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    app = spark.read.schema(jobs.APPEARANCE_SCHEMA).parquet(os.path.join(data_dir, "appearances.parquet"))
    paths = _split(app, os.path.join(work, "split"), 5)
    source = os.path.join(work, "source")
    _feed(paths[:1], source)
    jobs.appearance_counts_stream(spark, source, os.path.join(work, "state"), max_files=1)
    _feed(paths[1:], source)
    got = jobs.appearance_counts_stream(spark, source, os.path.join(work, "state"), max_files=2)
    want = app.groupBy("actor_id", "capacity").agg(F.count(F.lit(1)).alias("appearances"),
                                                   F.countDistinct("segment_id").alias("segments"))
    assert _rows(got, ["actor_id", "capacity"]) == _rows(want, ["actor_id", "capacity"])
