"""Repository activity: commit, issue and pull-request events exported as CSV rows.

Raw rows are cleaned per event type (repeats, incomplete rows, local times
with offsets parsed to UTC, unparseable times quarantined), then analysed:
busiest repositories, activity by year, month and hour, contributors and
pull-request acceptance.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import activity as L
from strata.operators import profile as A
from strata.operators.relational import count_duplicates, drop_duplicate_rows
from strata.operators.tables import upsert_by_key
from strata.session import new_location
from strata.sources.catalog import table_inventory as inventory
from strata.sources.files import read_table

EVENT_SCHEMA = ("row_index bigint, repo_id bigint, repo_name string, event_type string, event_datetime string, "
                "data_collection_date string, contributor_name string, pr_merge_status string")
REQUIRED = ["repo_id", "repo_name", "event_type", "event_datetime", "data_collection_date", "contributor_name"]
CLEAN_COLUMNS = ["row_index", "event_type", "repo_id", "event_time", "contributor_name", "pr_merge_status"]
EVENT_TYPES = ["commit", "issue", "pull_request"]


def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """The raw export, read with its declared schema."""
    return read_table(spark, folder, "repo_events", EVENT_SCHEMA)


def clean_events(raw: DataFrame, distinct: bool = False) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of a raw export; ``distinct`` says that no row in it repeats."""
    clean, quarantined = L.clean_activity(
        raw, REQUIRED, "event_datetime",
        required_when={"pull_request": (F.col("event_type") == "pull_request", ["pr_merge_status"])}, distinct=distinct)
    clean = clean.withColumn("pr_merge_status", F.when(F.col("event_type") == "pull_request", F.col("pr_merge_status")))
    return clean.select(*CLEAN_COLUMNS), quarantined


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows of the export (see clean_events), without writing anything."""
    return clean_events(raw_events(spark, folder))[0]


def repo_events_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Write one cleaned table per event type and the quarantined rows with their reason."""
    raw = drop_duplicate_rows(raw_events(spark, folder)).persist(StorageLevel.DISK_ONLY)  # both writes read it
    clean, quarantined = clean_events(raw, distinct=True)
    run = new_location(spark, "repo_events_clean")
    clean.write.partitionBy("event_type").parquet(f"{run}/clean")
    quarantined.write.parquet(f"{run}/quarantine")
    raw.unpersist()
    return spark.read.parquet(f"{run}/clean").select(*CLEAN_COLUMNS)


def busiest_repo_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per event type, the repository with most cleaned events, with its first and last event."""
    return L.busiest(cleaned(spark, folder), ["event_type"], "repo_id", "event_time").select(
        "event_type", "repo_id", "events", "first_event", "last_event")


def _busiest_rows(spark: SparkSession, folder: str) -> DataFrame:
    return L.rows_of_busiest(cleaned(spark, folder), ["event_type"], "repo_id", "event_time")


def repo_activity_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Events per UTC year in each event type's busiest repository, ranked."""
    return L.activity_by_period(_busiest_rows(spark, folder), ["event_type"], F.year("event_time"), "year").select(
        "event_type", "year", "events", "rank")


def repo_activity_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Events per month of the busiest year of each event type's busiest repository, ranked."""
    rows = _busiest_rows(spark, folder)
    years = L.activity_by_period(rows, ["event_type"], F.year("event_time"), "year").where(F.col("rank") == 1)
    top = years.select(F.col("event_type").alias("_type"), F.col("year"))
    in_top_year = rows.join(F.broadcast(top), (F.col("event_type") == F.col("_type"))
                            & (F.year("event_time") == F.col("year")), "inner").drop("_type")
    return L.activity_by_period(in_top_year, ["event_type", "year"], F.month("event_time"), "month").select(
        "event_type", "year", "month", "events", "rank")


def repo_activity_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Events per UTC hour of day in each event type's busiest repository, ranked."""
    return L.activity_by_period(_busiest_rows(spark, folder), ["event_type"], F.hour("event_time"), "hour").select(
        "event_type", "hour", "events", "rank")


def _busiest_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    prs = cleaned(spark, folder).where(F.col("event_type") == "pull_request")
    return L.rows_of_busiest(prs, ["event_type"], "repo_id", "event_time")


def top_pr_contributors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top five pull-request contributors of the busiest repository, over all and merged requests."""
    scopes = {"all": None, "merged": F.col("pr_merge_status") == "merged"}
    return L.top_contributors(_busiest_pull_requests(spark, folder), "contributor_name", k, scopes).select(
        "scope", "rank", "contributor_name", "prs", "contributors")


def pr_acceptance_rates(spark: SparkSession, folder: str, min_prs: int = 3) -> DataFrame:
    """Per contributor with at least three requests: total, merged, unmerged and rounded merge percent."""
    rates = L.acceptance_rates(_busiest_pull_requests(spark, folder), "contributor_name", F.col("pr_merge_status") == "merged")
    return L.keep_active(rates, "total", min_prs).select("contributor_name", "total", "merged", "unmerged", "percent")


def pr_cohort_comparison(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Mean merge percent of the five busiest against the five least busy active contributors."""
    path = new_location(spark, "pr_rates")  # both cohorts read it
    pr_acceptance_rates(spark, folder).write.parquet(path)
    rates = spark.read.parquet(path)
    found = L.compare_cohorts(rates, "contributor_name", "total", "percent", k)
    cohorts = spark.createDataFrame([("top",), ("bottom",)], "cohort string")
    return cohorts.join(found, "cohort", "left").select(
        "cohort", F.coalesce("members", F.lit(0)).cast("long").alias("members"), "mean_percent")


def repo_time_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Events and first and last event time per repository and event type."""
    return A.time_span(cleaned(spark, folder), "event_time", ["repo_id", "event_type"]).select(
        "repo_id", "event_type", "events", "first_event", "last_event")


EVENT_ID = ["repo_id", "event_type", "event_datetime", "contributor_name"]
COLLECTED = ["data_collection_date", "row_index"]


def repo_event_store(spark: SparkSession, folder: str) -> DataFrame:
    """The newest record of each event over all collections.

    Writing one collection after another by event id leaves the record of the last collection that has the
    event, and in it the one with the greatest row_index. So one aggregation over all of them gives the store,
    and a later collection joins it with :func:`upsert_by_key`. Rows without an id, and how many records
    each collection added and replaced, are written apart.
    """
    run = new_location(spark, "repo_event_store")
    known = reduce(Column.__and__, [F.coalesce(F.col(c).cast("string") != "", F.lit(False)) for c in EVENT_ID])
    rows = raw_events(spark, folder)
    rows.where(~known).write.parquet(f"{run}/without_id")
    upsert_by_key(rows.where(known).limit(0), rows.where(known), EVENT_ID, COLLECTED).write.parquet(f"{run}/events")
    touched = rows.where(known).select(*EVENT_ID, "data_collection_date").distinct()
    added = touched.groupBy(*EVENT_ID).agg(F.min("data_collection_date").alias("data_collection_date"))
    counts = touched.groupBy("data_collection_date").agg(F.count("*").alias("records")).join(
        added.groupBy("data_collection_date").agg(F.count("*").alias("added")), "data_collection_date", "left")
    counts.select("data_collection_date", F.coalesce("added", F.lit(0)).alias("added"),
                  (F.col("records") - F.coalesce("added", F.lit(0))).alias("replaced")).write.parquet(f"{run}/collections")
    return spark.read.parquet(f"{run}/events").select(*EVENT_ID, "row_index", "repo_name", "data_collection_date", "pr_merge_status")


def repo_bus_factor(spark: SparkSession, folder: str) -> DataFrame:
    """The fewest contributors who together made at least half of each repository's commits.

    Contributors with equal numbers of commits are counted together, so even the largest repository has few
    rows to run through: no more than there are different numbers.
    """
    commits = cleaned(spark, folder).where(F.col("event_type") == "commit")
    people = commits.groupBy("repo_id", "contributor_name").agg(F.count("*").alias("n"))
    levels = people.groupBy("repo_id", "n").agg(F.count("*").alias("people"))
    all_, above = Window.partitionBy("repo_id"), Window.partitionBy("repo_id").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    made = F.col("n") * F.col("people")
    levels = levels.select("repo_id", "n", F.sum(made).over(all_).alias("commits"), F.sum("people").over(all_).alias("contributors"),
                           F.max("n").over(all_).alias("most"), F.coalesce(F.sum(made).over(above), F.lit(0)).alias("made_above"),
                           F.coalesce(F.sum("people").over(above), F.lit(0)).alias("people_above"), made.alias("made"))
    lacking = F.ceil(F.col("commits") / 2) - F.col("made_above")  # commits still needed for half of them
    return levels.where((lacking > 0) & (lacking <= F.col("made"))).select(
        "repo_id", "commits", "contributors", (F.col("people_above") + F.ceil(lacking / F.col("n"))).alias("bus_factor"),
        (F.col("most") / F.col("commits")).alias("top_share"))


def repo_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and exact repeated rows per event type of the raw export."""
    return count_duplicates(raw_events(spark, folder), by=["event_type"]).select("event_type", "rows", "duplicates")


def active_pr_authors(spark: SparkSession, folder: str, min_prs: int = 20) -> DataFrame:
    """Per repository, contributors with at least twenty pull requests that carry a merge status."""
    raw = raw_events(spark, folder).where((F.col("event_type") == "pull_request") & F.col("contributor_name").isNotNull())
    counts = raw.groupBy("repo_id", "contributor_name").agg(
        F.count("pr_merge_status").alias("prs"), F.count_if(F.col("pr_merge_status") == "merged").alias("merged"))
    return L.keep_active(counts, "prs", min_prs)


def repo_contributors_approx(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Distinct contributors per repository and year from mergeable HLL sketches.

    With 2^14 buckets the relative standard error is about 0.8%; sketches are
    built map-side and merged, so a very large repository never needs its
    names in one place. Small counts are kept exactly by the sketch's list mode.
    """
    rows = cleaned(spark, folder)
    return (rows.groupBy("repo_id", F.year("event_time").alias("year"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("contributor_name", lg_k)).alias("contributors_approx")))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Position, type and non-NULL count of each column of the raw export, with the row count."""
    return A.profile_columns(read_table(spark, folder, "repo_events"))


PROJECT_TABLES = ["repo_events", "actors", "seasons", "episodes", "segments", "appearances", "shoppers",
                  "reservations", "tickets", "weather_reports", "city_loads", "model_replies"]


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every project table with its row count, repeats included."""
    return inventory({t: read_table(spark, folder, t) for t in PROJECT_TABLES})


def cross_repo_contributors(spark: SparkSession, folder: str, min_repos: int = 3) -> DataFrame:
    """Contributors active in several repositories: reach, events, merged pull requests, first and last event."""
    merged = F.count_if((F.col("event_type") == "pull_request") & (F.col("pr_merge_status") == "merged"))
    per_repo = cleaned(spark, folder).groupBy("contributor_name", "repo_id").agg(
        F.count("*").alias("events"), merged.alias("merged_prs"),
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"))
    return per_repo.groupBy("contributor_name").agg(
        F.count("*").alias("repos"), F.sum("events").alias("events"), F.sum("merged_prs").alias("merged_prs"),
        F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event")).where(F.col("repos") >= min_repos)


def contributor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository and joining year, how many of those who joined were active in each year since."""
    years = cleaned(spark, folder).groupBy("repo_id", "contributor_name").agg(
        F.collect_set(F.year("event_time")).alias("years"))  # a few years each
    active = years.select("repo_id", F.array_min("years").alias("joined_year"), F.explode("years").alias("active_year"))
    counts = active.groupBy("repo_id", "joined_year", "active_year").agg(F.count("*").alias("contributors"))
    joined = F.max(F.when(F.col("active_year") == F.col("joined_year"), F.col("contributors"))).over(
        Window.partitionBy("repo_id", "joined_year"))
    return counts.withColumn("joined", joined).withColumn("retention", F.col("contributors") / F.col("joined"))


# ---- reference SQL -------------------------------------------------------------------

_CLEAN_SQL = """
  WITH d AS (SELECT DISTINCT * FROM repo_events),
  k AS (SELECT * FROM d WHERE repo_id IS NOT NULL AND length(repo_name) > 0 AND length(event_type) > 0
          AND length(event_datetime) > 0 AND length(data_collection_date) > 0 AND length(contributor_name) > 0
          AND (event_type <> 'pull_request' OR length(pr_merge_status) > 0)),
  p AS (SELECT *, CASE WHEN regexp_full_match(event_datetime, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}[+-]\\d{2}:\\d{2}')
          THEN CAST(timezone('UTC', try_strptime(event_datetime, '%Y-%m-%d %H:%M:%S%z')) AS TIMESTAMP) END AS event_time FROM k)
  SELECT row_index, event_type, repo_id, event_time, contributor_name,
         CASE WHEN event_type = 'pull_request' THEN pr_merge_status END AS pr_merge_status
  FROM p WHERE event_time IS NOT NULL
"""

REPO_EVENTS_CLEAN_SQL = _CLEAN_SQL

_BUSIEST_SQL = f"""
  SELECT * FROM (SELECT event_type, repo_id, count(*) AS events, min(event_time) AS first_event,
                        max(event_time) AS last_event,
                        row_number() OVER (PARTITION BY event_type ORDER BY count(*) DESC, repo_id) AS r
                 FROM ({_CLEAN_SQL}) GROUP BY event_type, repo_id) WHERE r = 1
"""

BUSIEST_REPO_SPAN_SQL = f"SELECT event_type, repo_id, events, first_event, last_event FROM ({_BUSIEST_SQL})"

_BUSY_ROWS_SQL = f"SELECT c.* FROM ({_CLEAN_SQL}) c JOIN ({_BUSIEST_SQL}) b USING (event_type, repo_id)"

REPO_ACTIVITY_BY_YEAR_SQL = f"""
  SELECT event_type, CAST(year(event_time) AS INTEGER) AS year, count(*) AS events,
         CAST(row_number() OVER (PARTITION BY event_type ORDER BY count(*) DESC, year(event_time)) AS INTEGER) AS rank
  FROM ({_BUSY_ROWS_SQL}) GROUP BY event_type, year(event_time)
"""

REPO_ACTIVITY_BY_MONTH_SQL = f"""
  WITH y AS (SELECT event_type, year FROM ({REPO_ACTIVITY_BY_YEAR_SQL}) WHERE rank = 1)
  SELECT r.event_type, y.year, CAST(month(r.event_time) AS INTEGER) AS month, count(*) AS events,
         CAST(row_number() OVER (PARTITION BY r.event_type ORDER BY count(*) DESC, month(r.event_time)) AS INTEGER) AS rank
  FROM ({_BUSY_ROWS_SQL}) r JOIN y ON y.event_type = r.event_type AND year(r.event_time) = y.year
  GROUP BY r.event_type, y.year, month(r.event_time)
"""

REPO_ACTIVITY_BY_HOUR_SQL = f"""
  SELECT event_type, CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS events,
         CAST(row_number() OVER (PARTITION BY event_type ORDER BY count(*) DESC, hour(event_time)) AS INTEGER) AS rank
  FROM ({_BUSY_ROWS_SQL}) GROUP BY event_type, hour(event_time)
"""

_PR_ROWS_SQL = f"SELECT * FROM ({_BUSY_ROWS_SQL}) WHERE event_type = 'pull_request'"

TOP_PR_CONTRIBUTORS_SQL = f"""
  WITH s AS (SELECT 'all' AS scope, contributor_name FROM ({_PR_ROWS_SQL})
             UNION ALL SELECT 'merged', contributor_name FROM ({_PR_ROWS_SQL}) WHERE pr_merge_status = 'merged'),
  c AS (SELECT scope, contributor_name, count(*) AS prs FROM s GROUP BY 1, 2),
  t AS (SELECT scope, count(*) AS contributors FROM c GROUP BY 1),
  r AS (SELECT *, row_number() OVER (PARTITION BY scope ORDER BY prs DESC, contributor_name COLLATE "C") AS rank FROM c)
  SELECT r.scope, CAST(r.rank AS INTEGER) AS rank, r.contributor_name, r.prs, t.contributors
  FROM r JOIN t USING (scope) WHERE r.rank <= 5
"""

PR_ACCEPTANCE_RATES_SQL = f"""
  SELECT contributor_name, count(*) AS total, count(*) FILTER (WHERE pr_merge_status = 'merged') AS merged,
         count(*) - count(*) FILTER (WHERE pr_merge_status = 'merged') AS unmerged,
         CAST(round_even(100.0 * count(*) FILTER (WHERE pr_merge_status = 'merged') / count(*), 0) AS INTEGER) AS percent
  FROM ({_PR_ROWS_SQL}) GROUP BY contributor_name HAVING count(*) >= 3
"""

PR_COHORT_COMPARISON_SQL = f"""
  WITH r AS ({PR_ACCEPTANCE_RATES_SQL}),
  t AS (SELECT * FROM r ORDER BY total DESC, contributor_name COLLATE "C" LIMIT 5),
  b AS (SELECT * FROM r ORDER BY total ASC, contributor_name COLLATE "C" LIMIT 5)
  SELECT 'top' AS cohort, count(*) AS members, avg(percent) AS mean_percent FROM t
  UNION ALL SELECT 'bottom', count(*), avg(percent) FROM b
"""

REPO_TIME_SPANS_SQL = f"""
  SELECT repo_id, event_type, count(*) AS events, min(event_time) AS first_event, max(event_time) AS last_event
  FROM ({_CLEAN_SQL}) GROUP BY 1, 2
"""

REPO_DUPLICATE_ROWS_SQL = """
  SELECT event_type, sum(n) AS rows, sum(n - 1) AS duplicates
  FROM (SELECT event_type, count(*) AS n FROM repo_events GROUP BY ALL_COLUMNS_PLACEHOLDER) GROUP BY event_type
""".replace("GROUP BY ALL_COLUMNS_PLACEHOLDER", "GROUP BY row_index, repo_id, repo_name, event_type, event_datetime, "
            "data_collection_date, contributor_name, pr_merge_status")

ACTIVE_PR_AUTHORS_SQL = """
  SELECT repo_id, contributor_name, count(pr_merge_status) AS prs,
         count(*) FILTER (WHERE pr_merge_status = 'merged') AS merged
  FROM repo_events WHERE event_type = 'pull_request' AND contributor_name IS NOT NULL
  GROUP BY 1, 2 HAVING count(pr_merge_status) >= 20
"""

TABLE_INVENTORY_SQL = "\nUNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
                                          for t in PROJECT_TABLES)

CROSS_REPO_CONTRIBUTORS_SQL = f"""
  SELECT contributor_name, count(DISTINCT repo_id) AS repos, count(*) AS events,
         count(*) FILTER (WHERE event_type = 'pull_request' AND pr_merge_status = 'merged') AS merged_prs,
         min(event_time) AS first_event, max(event_time) AS last_event
  FROM ({_CLEAN_SQL}) GROUP BY 1 HAVING count(DISTINCT repo_id) >= 3
"""

CONTRIBUTOR_RETENTION_SQL = f"""
  WITH e AS (SELECT DISTINCT repo_id, contributor_name, CAST(year(event_time) AS INTEGER) AS y FROM ({_CLEAN_SQL})),
       j AS (SELECT repo_id, contributor_name, min(y) AS joined_year FROM e GROUP BY 1, 2),
       n AS (SELECT repo_id, joined_year, count(*) AS joined FROM j GROUP BY 1, 2)
  SELECT repo_id, joined_year, y AS active_year, count(*) AS contributors, any_value(joined) AS joined,
         count(*) / any_value(joined) AS retention
  FROM e JOIN j USING (repo_id, contributor_name) JOIN n USING (repo_id, joined_year) GROUP BY 1, 2, 3
"""

REPO_EVENT_STORE_SQL = """
  SELECT repo_id, event_type, event_datetime, contributor_name, row_index, repo_name, data_collection_date, pr_merge_status
  FROM (SELECT *, row_number() OVER (PARTITION BY repo_id, event_type, event_datetime, contributor_name
                                     ORDER BY data_collection_date DESC, row_index DESC) AS rn
        FROM repo_events WHERE repo_id IS NOT NULL AND event_type <> '' AND event_datetime <> '' AND contributor_name <> '')
  WHERE rn = 1
"""

REPO_BUS_FACTOR_SQL = f"""
  WITH c AS (SELECT repo_id, contributor_name, count(*) AS n FROM ({REPO_EVENTS_CLEAN_SQL}) WHERE event_type = 'commit' GROUP BY 1, 2),
  r AS (SELECT *, sum(n) OVER (PARTITION BY repo_id ORDER BY n DESC, contributor_name) AS so_far,
               sum(n) OVER (PARTITION BY repo_id) AS commits FROM c)
  SELECT repo_id, CAST(any_value(commits) AS BIGINT) AS commits, count(*) AS contributors,
         count(*) FILTER (WHERE 2 * (so_far - n) < commits) AS bus_factor, max(n) / any_value(commits) AS top_share
  FROM r GROUP BY repo_id
"""
