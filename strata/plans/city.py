"""City table: staging loads, current state, type-2 history and model enrichment.

``city_loads`` holds six load batches of a city table through the year;
``model_replies`` holds stored replies of a text model asked to rate each
city's livability. The jobs here derive the current state, keep type-2
history (a new version only when a load fills a missing value), build
prompts, parse replies and write the parsed livability back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.scalar import json_value, utc_date
from strata.operators import enrich as E
from strata.operators import tables as M
from strata.operators.history import HistoryStore
from strata.operators.relational import filter_terms
from strata.session import new_location
from strata.sources.files import read_table

CITY_SCHEMA = ("city_id bigint, name string, country_code string, district string, population bigint, "
               "livability string, data_source string, load_time timestamp")
CITY_COLUMNS = [c.split()[0] for c in CITY_SCHEMA.split(", ")]
REPLY_SCHEMA = "request_id bigint, prompt string, reply string, reply_status string, generated_at timestamp"
TRACKED = ["district", "population", "livability"]
PROMPT_FIELDS = ["city_id", "name", "country_code", "district", "population"]
INSTRUCTION = ("Rate how pleasant daily life is in the city described below. Answer in JSON with the key city_id "
               "copied from the input and an object livability holding scores from 1 to 10 and a summary.")


def city_loads(spark: SparkSession, folder: str) -> DataFrame:
    """All load batches of the city staging table, read with the declared schema."""
    return read_table(spark, folder, "city_loads", CITY_SCHEMA)


def model_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Stored replies of the text model, read with the declared schema."""
    return read_table(spark, folder, "model_replies", REPLY_SCHEMA)


def current_state(loads: DataFrame) -> DataFrame:
    """Latest load of each city, whatever order the rows arrive in."""
    return M.latest_per_key(loads, ["city_id"], ["load_time"])


def city_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The latest load of every city (greatest load_time), whatever order the rows arrive in."""
    return current_state(city_loads(spark, folder))


def city_load_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(city_id, load_time) pairs delivered on more than one row, with their number of copies."""
    return (city_loads(spark, folder).groupBy("city_id", "load_time").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


# ---- history ------------------------------------------------------------------

def _batches(loads: DataFrame) -> list:
    """The load batches (UTC dates of load_time) in order; one small value per batch."""
    return [r["load_date"] for r in loads.select(utc_date("load_time").alias("load_date")).distinct()
            .orderBy("load_date").collect()]


def history_from_loads(loads: DataFrame) -> DataFrame:
    """The whole type-2 history in one pass: every city's loads folded in load_time order."""
    return M.scd2_merge(None, loads, "city_id", TRACKED, "load_time", CITY_COLUMNS)


def city_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the load batches one by one to the history, as a scheduled merge would.

    Before each merge the pending changes are counted, after it the rows; the counts are written next to the
    final state. A merge writes what it changes to a new location.
    """
    loads = city_loads(spark, folder).withColumn("_batch", utc_date("load_time"))
    run = new_location(spark, "city_history")
    store = HistoryStore(spark, run, "city_id", TRACKED, "load_time", CITY_SCHEMA)
    metrics = []
    for batch in _batches(loads):
        pending = store.merge(loads.where(F.col("_batch") == F.lit(batch)))
        metrics.append((str(batch), pending, store.read().count()))
    spark.createDataFrame(metrics, "load_date string, pending long, rows long").write.parquet(f"{run}/merge_counts")
    return store.read()


def pending_city_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch after the first: cities loaded, and those opening a new version against earlier history.

    Computed from the single-pass history: a city is pending in a batch when
    one of its versions opens at a load time inside that batch.
    """
    loads = city_loads(spark, folder)
    history = history_from_loads(loads)
    first = loads.agg(F.min(utc_date("load_time"))).first()[0]
    loaded = loads.groupBy(utc_date("load_time").alias("load_date")).agg(F.countDistinct("city_id").alias("cities"))
    opened = history.groupBy(utc_date("effective_time").alias("load_date")).agg(
        F.countDistinct("city_id").alias("pending"))
    return (loaded.join(opened, "load_date", "left").where(F.col("load_date") > F.lit(first))
            .select("load_date", "cities", F.coalesce("pending", F.lit(0)).cast("long").alias("pending")))


# ---- prompts, replies, write-back ---------------------------------------------

def build_city_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """One prompt per current city: the rating instruction followed by the city as compact JSON."""
    return E.build_prompts(city_current_state(spark, folder), INSTRUCTION, PROMPT_FIELDS, "city_id")


def parse_model_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored reply cleaned of code fences and parsed: echoed city id, livability JSON, parse flag."""
    return E.parse_replies(model_replies(spark, folder)).select("request_id", "city_id", "livability", "parse_ok")


def usable_replies(parsed: DataFrame) -> DataFrame:
    """One reply per city: parsed, with a city id; the latest generated_at wins, ties to the larger request."""
    ok = parsed.where(F.col("parse_ok") & F.col("city_id").isNotNull())
    return M.latest_per_key(ok.select("city_id", "livability", "generated_at", "request_id"),
                            ["city_id"], ["generated_at", "request_id"])


def duplicate_reply_cities(parsed: DataFrame) -> DataFrame:
    """Cities with more than one usable reply (an error in a strict write-back), with the count."""
    ok = parsed.where(F.col("parse_ok") & F.col("city_id").isNotNull())
    return ok.groupBy("city_id").agg(F.count(F.lit(1)).alias("replies")).where(F.col("replies") > 1)


def _write_back(spark: SparkSession, folder: str, mode: str, name: str) -> DataFrame:
    target = city_current_state(spark, folder)
    run = new_location(spark, name)
    E.parse_replies(model_replies(spark, folder)).select(
        "request_id", "city_id", "livability", "parse_ok", "generated_at").write.parquet(f"{run}/parsed_replies")
    parsed = spark.read.parquet(f"{run}/parsed_replies")
    duplicate_reply_cities(parsed).write.parquet(f"{run}/duplicate_replies")
    replies = usable_replies(parsed).select("city_id", F.col("livability").alias("_reply"))
    joined = target.join(replies.withColumn("_matched", F.lit(True)), "city_id", "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    if mode == "overwrite":
        out = joined.withColumns({"livability": F.col("_reply")})
        out = E.tag_provenance(out, ["livability"], "model")
    elif mode == "update":
        out = joined.withColumns({"livability": F.when(matched, F.col("_reply")).otherwise(F.col("livability")),
                                  "data_source": F.when(matched, F.lit("model")).otherwise(F.col("data_source"))})
    else:
        fill = matched & F.col("livability").isNull()
        out = joined.withColumns({"livability": F.when(fill, F.col("_reply")).otherwise(F.col("livability")),
                                  "data_source": F.when(fill, F.lit("model")).otherwise(F.col("data_source"))})
    out.select(*CITY_COLUMNS).write.parquet(f"{run}/city")
    return spark.read.parquet(f"{run}/city")


def livability_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Every current city row takes its reply's livability (NULL without one); enriched rows are tagged."""
    return _write_back(spark, folder, "overwrite", "livability_overwrite")


def livability_update_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Cities with a usable reply take its livability and the 'model' tag; the others keep theirs."""
    return _write_back(spark, folder, "update", "livability_update")


def livability_fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Only cities whose livability is NULL and that have a usable reply take the reply's value."""
    return _write_back(spark, folder, "fill", "livability_fill")


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """After the overwrite, cities per walkability score (NULL as its own group) and their share."""
    city = livability_overwrite(spark, folder)
    walk = F.try_variant_get(F.try_parse_json("livability"), F.lit("$.walkability"), "int")
    return E.enrichment_coverage(city, walk, "walkability")


def attach_country_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """'code:cities,' for every country code of the current cities, attached to every current city."""
    from strata.operators.profile import attach_dictionary

    current = city_current_state(spark, folder).select("city_id", "country_code").cache()
    lookup = current.groupBy("country_code").agg(F.count(F.lit(1)).alias("cities"))
    return attach_dictionary(current, lookup, "country_code", "cities")


def city_livability_enrichment(spark: SparkSession, folder: str, model_factory: Callable[[], object],
                               requests_per_minute: float | None = None, options: dict | None = None) -> DataFrame:
    """The whole job: prompt current cities, call the model, store and parse replies, overwrite, tag."""
    run = new_location(spark, "city_enrichment")
    out = E.enrich(city_current_state(spark, folder), "city_id", INSTRUCTION, PROMPT_FIELDS, {"livability": "json"},
                   model_factory, f"{run}/replies", requests_per_minute=requests_per_minute, options=options)
    out.select(*CITY_COLUMNS).write.parquet(f"{run}/city")
    return spark.read.parquet(f"{run}/city")


def generate_city_replies(spark: SparkSession, folder: str, model_factory: Callable[[], object],
                          requests_per_minute: float | None = None, options: dict | None = None) -> DataFrame:
    """Call the model once per current city's prompt, paced to the quota; store and return the raw replies."""
    return E.answer_prompts(build_city_prompts(spark, folder), new_location(spark, "city_replies"), model_factory,
                            options, requests_per_minute)


DETAILS = {"district": "string", "population": "bigint", "livability": "json"}
DETAILS_INSTRUCTION = ("Some details of the city described below are missing. Answer in JSON with the key city_id copied from the "
                       "input, and with district, population and an object livability as far as you know them.")


def fill_missing_details(cities: DataFrame, model_factory: Callable[[], object], store: str) -> DataFrame:
    """Current cities with gaps filled from the model's replies; what a city has never changes, and only
    cities with a gap are sent."""
    gap = F.col("district").isNull() | F.col("population").isNull() | F.col("livability").isNull()
    return E.enrich(cities, "city_id", DETAILS_INSTRUCTION, PROMPT_FIELDS, DETAILS, model_factory, store, "fill", gap)


def city_missing_details_fill(spark: SparkSession, folder: str, model_factory: Callable[[], object]) -> DataFrame:
    """Fill the gaps of every current city, and write the cities and the number of filled cells per column."""
    run = new_location(spark, "city_details")
    cities = city_current_state(spark, folder)
    fill_missing_details(cities, model_factory, f"{run}/replies").select(*CITY_COLUMNS).write.parquet(f"{run}/city")
    filled = spark.read.parquet(f"{run}/city")
    known = lambda df: df.select(*[F.count(c).alias(c) for c in DETAILS])
    changes = known(filled).alias("after").join(known(cities).alias("before"))
    changes.select(*[(F.col(f"after.{c}") - F.col(f"before.{c}")).alias(c) for c in DETAILS]).write.parquet(f"{run}/filled_cells")
    return filled


PROJECTIONS = {"population_2100": "double", "population_3000": "double"}
PROJECTION_COLUMNS = ["city_id", "name", "country_code", "district", "population", *PROJECTIONS, "data_source", "load_time",
                      "effective_time", "discontinue_time", "status_flag"]
PROJECTION_INSTRUCTION = ("Project the population of the city described below for the years 2100 and 3000. Answer in JSON with "
                          "the keys city_id, copied from the input, population_2100 and population_3000.")


def unprojected_history(cities: DataFrame) -> DataFrame:
    """One current version for each city, in force since its load, without projections."""
    return M.alter_columns(cities, add=PROJECTIONS, drop=["livability"]).withColumns({
        "effective_time": F.col("load_time"), "discontinue_time": F.lit(None).cast("timestamp"), "status_flag": F.lit(True)}).select(*PROJECTION_COLUMNS)


def project_populations(history: DataFrame, model_factory: Callable[[], object], run: str, now: Column) -> DataFrame:
    """``history`` with a version from ``now`` on for each city whose projections are new or have changed.

    Replies, the number of pending changes and that of the rows afterwards are written under ``run``. A city
    whose call failed, or whose reply holds no projection, stays as it is.
    """
    current = history.where("status_flag")
    answers = E.model_values(current, "city_id", PROJECTION_INSTRUCTION, PROMPT_FIELDS, PROJECTIONS, model_factory, f"{run}/replies")
    answers.where(F.coalesce(*PROJECTIONS).isNotNull()).write.mode("overwrite").parquet(f"{run}/projections")
    spark = history.sparkSession
    projections = spark.read.parquet(f"{run}/projections").withColumn("data_source", F.lit("model"))
    pending = M.changed_values(current, projections, "city_id").count()
    path = new_location(spark, "city_projections")
    M.publish_values(history, projections, "city_id", now).write.parquet(f"{path}/history")
    published = spark.read.parquet(f"{path}/history")
    counts = [(pending, published.count())]
    spark.createDataFrame(counts, "pending long, rows long").write.parquet(f"{path}/merge_counts")
    return published


def city_population_projection(spark: SparkSession, folder: str, model_factory: Callable[[], object], now: Column) -> DataFrame:
    """Project every current city's population for two years and publish the answers as type-2 history."""
    history = unprojected_history(city_current_state(spark, folder))
    return project_populations(history, model_factory, new_location(spark, "city_projections"), now)


def city_reply_store(spark: SparkSession, folder: str, model_factory: Callable[[], object]) -> DataFrame:
    """Keep a store of replies up to date through all load batches: (city_id, prompt, first_sent, calls, succeeded).

    After each batch, every city known so far has one current prompt. Only prompts without a successful
    reply are sent: new ones, and those whose calls have failed so far.
    """
    loads = city_loads(spark, folder)
    store = new_location(spark, "city_reply_store")
    for batch in _batches(loads):
        cities = current_state(loads.where(utc_date("load_time") <= F.lit(batch)))
        prompts = E.build_prompts(cities, INSTRUCTION, PROMPT_FIELDS, "city_id")
        E.answer_prompts(prompts, store, model_factory, run=str(batch))
    calls = E.read_store(spark, store, E.REPLIES)
    city = json_value(F.substring("prompt", len(INSTRUCTION) + 1, 1 << 30), "$.city_id").cast("bigint")
    return calls.groupBy("prompt").agg(
        F.to_date(F.min("run")).alias("first_sent"), F.count("*").alias("calls"), F.bool_or(F.col("reply_status") == "").alias("succeeded")
    ).select(city.alias("city_id"), "prompt", "first_sent", "calls", "succeeded")


def documents_naming_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that name any city ever loaded, as whole words, with their source and language."""
    names = city_loads(spark, folder).select(F.trim("name")).where(F.trim("name") != "")
    documents = read_table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    return filter_terms(documents, "text", names).drop("text")


# ---- reference SQL -------------------------------------------------------------------

_CURRENT_SQL = """
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY load_time DESC) AS rn
  FROM city_loads) WHERE rn = 1
"""

CITY_CURRENT_STATE_SQL = _CURRENT_SQL

CITY_LOAD_DUPLICATE_KEYS_SQL = """
  SELECT city_id, load_time, count(*) AS copies FROM city_loads GROUP BY 1, 2 HAVING count(*) > 1
"""

BUILD_CITY_PROMPTS_SQL = f"""
  SELECT city_id, '{INSTRUCTION}' || CAST(json_object('city_id', city_id, 'name', name, 'country_code', country_code,
         'district', district, 'population', population) AS VARCHAR) AS prompt
  FROM ({_CURRENT_SQL})
"""

_PARSED_SQL = """
  WITH c AS (SELECT request_id, generated_at,
               trim(replace(replace(replace(reply, '```json', ''), '```', ''), chr(10), ''), ' ' || chr(9) || chr(13)) AS cleaned
             FROM model_replies),
  p AS (SELECT *, coalesce(CASE WHEN json_valid(cleaned) THEN json_type(cleaned) = 'OBJECT' ELSE false END, false) AS parse_ok FROM c)
  SELECT request_id, generated_at,
         CASE WHEN parse_ok THEN TRY_CAST(json_extract_string(cleaned, '$.city_id') AS BIGINT) END AS city_id,
         CASE WHEN parse_ok THEN CAST(json_extract(cleaned, '$.livability') AS VARCHAR) END AS livability,
         parse_ok
  FROM p
"""

PARSE_MODEL_REPLIES_SQL = f"SELECT request_id, city_id, livability, parse_ok FROM ({_PARSED_SQL})"

_USABLE_SQL = f"""
  SELECT city_id, livability FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY generated_at DESC, request_id DESC) AS rn
    FROM ({_PARSED_SQL}) WHERE parse_ok AND city_id IS NOT NULL) WHERE rn = 1
"""

LIVABILITY_OVERWRITE_SQL = f"""
  SELECT t.city_id, t.name, t.country_code, t.district, t.population, u.livability,
         CASE WHEN u.livability IS NOT NULL THEN 'model' ELSE t.data_source END AS data_source, t.load_time
  FROM ({_CURRENT_SQL}) t LEFT JOIN ({_USABLE_SQL}) u USING (city_id)
"""

LIVABILITY_UPDATE_MATCHED_SQL = f"""
  SELECT t.city_id, t.name, t.country_code, t.district, t.population,
         CASE WHEN u.city_id IS NOT NULL THEN u.livability ELSE t.livability END AS livability,
         CASE WHEN u.city_id IS NOT NULL THEN 'model' ELSE t.data_source END AS data_source, t.load_time
  FROM ({_CURRENT_SQL}) t LEFT JOIN ({_USABLE_SQL}) u ON u.city_id = t.city_id
"""

LIVABILITY_FILL_MISSING_SQL = f"""
  SELECT t.city_id, t.name, t.country_code, t.district, t.population,
         CASE WHEN u.city_id IS NOT NULL AND t.livability IS NULL THEN u.livability ELSE t.livability END AS livability,
         CASE WHEN u.city_id IS NOT NULL AND t.livability IS NULL THEN 'model' ELSE t.data_source END AS data_source,
         t.load_time
  FROM ({_CURRENT_SQL}) t LEFT JOIN ({_USABLE_SQL}) u ON u.city_id = t.city_id
"""

ENRICHMENT_COVERAGE_SQL = f"""
  SELECT TRY_CAST(json_extract(livability, '$.walkability') AS INTEGER) AS walkability, count(*) AS cities,
         count(*) / (SELECT count(*) FROM ({LIVABILITY_OVERWRITE_SQL}))::DOUBLE AS share
  FROM ({LIVABILITY_OVERWRITE_SQL}) GROUP BY 1
"""

ATTACH_COUNTRY_DICTIONARY_SQL = f"""
  WITH cur AS ({_CURRENT_SQL}),
  d AS (SELECT string_agg(country_code || ':' || n || ',', '' ORDER BY country_code) AS dictionary
        FROM (SELECT country_code, count(*) AS n FROM cur GROUP BY 1))
  SELECT city_id, country_code, dictionary FROM cur, d
"""

DOCUMENTS_NAMING_CITIES_SQL = r"""
  SELECT doc_id, lang, source FROM documents WHERE EXISTS (
    SELECT 1 FROM (SELECT DISTINCT trim(name, ' ') AS name FROM city_loads) c
    WHERE name <> '' AND regexp_matches(text, '(^|[^\p{L}\p{N}_])' || regexp_escape(name) || '($|[^\p{L}\p{N}_])'))
"""
