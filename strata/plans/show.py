"""Show warehouse: staging tables of a sketch show -> star schema -> data products.

Grain of the fact table: one actor appearing in one segment. Dimensions:
actor, episode (with its segment count), season, segment. Data products:
the actor product (fact + actor name + season year) and the segment product
(one row per segment that has appearances).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.scalar import year_start
from strata.operators import constraints as C
from strata.operators import enrich as E
from strata.operators import warehouse as W
from strata.operators.profile import value_counts
from strata.operators.relational import map_labels, scalar_lookup
from strata.session import new_location
from strata.sources.files import read_table

# Declared staging schemas.
SCHEMAS = {
    "actors": "actor_id bigint, actor_name string, gender string",
    "appearances": "appearance_id bigint, actor_id bigint, role string, capacity string, "
                   "is_voice_role boolean, segment_id bigint",
    "episodes": "episode_id bigint, aired_at string, season_id bigint, episode_order_in_season int",
    "seasons": "season_id bigint, year int, first_episode_id bigint, last_episode_id bigint, "
               "num_episode_in_season int",
    "segments": "segment_id bigint, name string, category string, episode_id bigint, segment_order_in_episode int",
}


def scopes() -> dict:
    """Row filters of the three scopes: every row, cast members, hosts (exact, case-sensitive)."""
    return {"all": None, "cast": F.col("capacity") == "cast", "host": F.col("capacity") == "host"}


def staging(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every show staging file of ``folder``, read with its declared schema."""
    return {name: read_table(spark, folder, name, schema) for name, schema in SCHEMAS.items()}


def fact_table(t: dict[str, DataFrame]) -> DataFrame:
    """Appearance fact: inner joins through actor, segment, episode and season."""
    return W.build_fact(
        t["appearances"].select("appearance_id", "actor_id", "segment_id", "capacity"),
        [(t["actors"].select("actor_id", "gender"), "actor_id"),
         (t["segments"].select("segment_id", "episode_id"), "segment_id"),
         (t["episodes"].select("episode_id", "season_id"), "episode_id"),
         (t["seasons"].select("season_id"), "season_id")],
        ["actor_id", "appearance_id", "segment_id", "episode_id", "season_id", "gender", "capacity"],
    )


def dimensions(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Actor, season, segment and episode dimensions (the episode one with its segment count)."""
    actor = W.build_dimension(t["actors"], {"actor_id": "actor_id", "actor_name": "actor_name", "gender": "gender"})
    season = W.build_dimension(t["seasons"], {"season_id": "season_id", "season_year": "year",
                                              "season_num_episode_in_season": "num_episode_in_season"})
    segment = W.build_dimension(t["segments"], {"segment_id": "segment_id", "segment_name": "name",
                                                "segment_category": "category", "episode_id": "episode_id",
                                                "segment_order_in_episode": "segment_order_in_episode"})
    episode = W.build_counted_dimension(
        W.build_dimension(t["episodes"], {"episode_id": "episode_id", "episode_aired_at": "aired_at",
                                          "season_id": "season_id",
                                          "episode_order_in_season": "episode_order_in_season"}),
        t["segments"], "episode_id", "segment_id", "num_segments_in_episode")
    return {"actor": actor, "season": season, "segment": segment, "episode": episode}


def actor_product(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with the actor's name and the season year as a date."""
    return (fact.join(dims["actor"].select("actor_id", "actor_name"), "actor_id", "inner")
            .join(dims["season"].select("season_id", "season_year"), "season_id", "inner")
            .select("appearance_id", "actor_id", "actor_name", "gender", "capacity",
                    year_start("season_year").alias("season_year"), "episode_id"))


def segment_product(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per segment with surviving appearances; the fact keys are de-duplicated before joining."""
    keys = fact.select("segment_id", "episode_id", "season_id").distinct()
    return (keys.join(dims["segment"].drop("episode_id"), "segment_id", "inner")
            .join(dims["episode"].drop("season_id"), "episode_id", "inner")
            .join(dims["season"], "season_id", "inner")
            .select("segment_id", "episode_id",
                    F.col("episode_aired_at").try_cast("timestamp_ntz").alias("episode_aired_at"),
                    "episode_order_in_season", "segment_name", "segment_category",
                    year_start("season_year").alias("season_year"),
                    "season_num_episode_in_season", "num_segments_in_episode"))


def _model(spark: SparkSession, folder: str):
    t = staging(spark, folder)
    fact = fact_table(t)
    dims = dimensions(t)
    return t, fact, dims


# ---- jobs ---------------------------------------------------------------------

def show_star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    """Reload staging, then write the fact, the four dimensions and both data products.

    Each run writes into a fresh folder and replaces (never appends to) what
    it writes; the returned fact rows are read back from the written table.
    """
    from strata.sources.catalog import reload_staging

    run = new_location(spark, "show")
    staged = {name: reload_staging(spark, f"show_staging_{name}", df, f"{run}/staging/{name}")
              for name, df in staging(spark, folder).items()}
    fact = fact_table(staged)
    fact.write.mode("overwrite").parquet(f"{run}/model/fact_appearance")
    fact = spark.read.parquet(f"{run}/model/fact_appearance")
    dims = dimensions(staged)
    for name, df in dims.items():
        df.write.mode("overwrite").parquet(f"{run}/model/dim_{name}")
    dims = {name: spark.read.parquet(f"{run}/model/dim_{name}") for name in dims}
    actor_product(fact, dims).write.mode("overwrite").parquet(f"{run}/product/actor")
    segment_product(fact, dims).write.mode("overwrite").parquet(f"{run}/product/segment")
    return fact


def show_episode_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes that have segments, each with its number of distinct segments."""
    return dimensions(staging(spark, folder))["episode"].select(
        "episode_id", "episode_aired_at", "season_id", "episode_order_in_season", "num_segments_in_episode")


def show_actor_product(spark: SparkSession, folder: str) -> DataFrame:
    """The actor data product: every fact row with actor name, episode and season year."""
    _, fact, dims = _model(spark, folder)
    return actor_product(fact, dims)


def show_segment_product(spark: SparkSession, folder: str) -> DataFrame:
    """The segment data product: one row per segment with appearances, with episode and season data."""
    _, fact, dims = _model(spark, folder)
    return segment_product(fact, dims)


def show_top_participants(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Five actors with the most distinct episodes, overall, as cast and as host."""
    t, fact, dims = _model(spark, folder)
    product = actor_product(fact, dims)
    top = W.top_participants(product, "actor_id", "episode_id", k, scopes())
    names = dims["actor"].select("actor_id", "actor_name")
    return top.join(names, "actor_id", "left").select(
        "scope", F.col("rank").cast("int").alias("rank"), "actor_id", "actor_name", F.col("_count").alias("episodes"))


def show_gender_ratio_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Female-to-male appearance ratio per season year, overall, for cast and for hosts."""
    product = show_actor_product(spark, folder)
    return W.ratio_over_time(product, "season_year", "gender", "female", "male", scopes()).select(
        "season_year", "scope", "female", "male", "ratio")


def show_segments_per_episode(spark: SparkSession, folder: str) -> DataFrame:
    """Segments per episode in episode order, for the segments-over-time chart."""
    product = show_segment_product(spark, folder)
    return W.children_over_time(product, "episode_id", ["season_year", "episode_aired_at", "num_segments_in_episode"])


def show_term_mentions_by_year(spark: SparkSession, folder: str, term: str = "Mayor Brackwell") -> DataFrame:
    """Per season year, segments whose name contains the term (case-sensitive)."""
    product = show_segment_product(spark, folder)
    return W.mentions_over_time(product, "season_year", "segment_name", term, "segment_id", "segments")


def show_referential_check(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-key and primary-key violation counts for the five staging tables (nine rows)."""
    t = staging(spark, folder)
    fks = [("appearances", "actor_id", "actors", "actor_id"),
           ("appearances", "segment_id", "segments", "segment_id"),
           ("segments", "episode_id", "episodes", "episode_id"),
           ("episodes", "season_id", "seasons", "season_id")]
    pks = [("actors", "actor_id"), ("appearances", "appearance_id"), ("segments", "segment_id"),
           ("episodes", "episode_id"), ("seasons", "season_id")]
    rows = [C.foreign_key_violations(t[child], t[parent], ck, pk).select(
        F.lit("foreign_key").alias("check"), F.lit(child).alias("table_name"), F.lit(ck).alias("column_name"),
        "violations") for child, ck, parent, pk in fks]
    rows += [C.unique_violations(t[table], key).select(
        F.lit("primary_key").alias("check"), F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
        "violations") for table, key in pks]
    return C.union_all(rows)


def show_long_serving_actors(spark: SparkSession, folder: str, min_seasons: int = 10) -> DataFrame:
    """Actors appearing in at least ten distinct seasons, with season, episode and appearance counts."""
    t, fact, _ = _model(spark, folder)
    per_actor = fact.groupBy("actor_id").agg(
        F.countDistinct("season_id").alias("seasons"), F.countDistinct("episode_id").alias("episodes"),
        F.count(F.lit(1)).alias("appearances"))
    return (per_actor.where(F.col("seasons") >= min_seasons)
            .join(t["actors"].select("actor_id", "actor_name"), "actor_id", "left")
            .select("actor_id", "actor_name", "seasons", "episodes", "appearances"))


REVIEW_INSTRUCTION = ("Write a short review of the show episode whose segments are listed below. Answer in JSON with the keys "
                      "episode_id, copied from the input, and review.")
THEME_INSTRUCTION = "Name the theme of the show segment with the title below. Answer in JSON with the keys title and theme."
THEMES = ["Brackwell", "Commercial", "Film", "Goodnights", "Monologue", "Open", "Performance", "Update"]


def episode_reviews(spark: SparkSession, folder: str, model_factory: Callable[[], object]) -> DataFrame:
    """Have a model review each episode from its segment titles, and store the reviews with the episodes.
    An episode without titles is not sent and has no review."""
    t = staging(spark, folder)
    place = F.struct("segment_order_in_episode", "segment_id", "name")
    titles = t["segments"].where(F.col("name") != "").groupBy("episode_id").agg(F.array_sort(F.collect_list(place)).alias("_segments"))
    episodes = t["episodes"].join(titles, "episode_id", "left").select("episode_id", "aired_at", F.col("_segments.name").alias("titles"))
    run = new_location(spark, "episode_reviews")
    E.enrich(episodes, "episode_id", REVIEW_INSTRUCTION, ["episode_id", "titles"], {"review": "string"}, model_factory,
             f"{run}/replies", "update", F.col("titles").isNotNull()).write.parquet(f"{run}/episodes")
    return spark.read.parquet(f"{run}/episodes").select(
        "episode_id", "aired_at", F.coalesce(F.size("titles"), F.lit(0)).cast("long").alias("titles"), "review")


def segment_theme_labels(spark: SparkSession, folder: str, model_factory: Callable[[], object]) -> DataFrame:
    """Label each segment with a theme from a closed list, asking a model once for each distinct title.

    A reply outside the list gives 'Unknown' and is written apart, as is the number of segments per theme.
    """
    segments = staging(spark, folder)["segments"].select("segment_id", "name", F.trim("name").alias("title"))
    run = new_location(spark, "segment_themes")
    titles = segments.where(F.col("title") != "").select("title").distinct()
    E.model_values(titles, "title", THEME_INSTRUCTION, ["title"], {"theme": "string"}, model_factory,
                   f"{run}/replies").write.parquet(f"{run}/answers")
    label = map_labels(F.lower("theme"), {t.lower(): t for t in THEMES}, "Unknown")
    answers = spark.read.parquet(f"{run}/answers").withColumn("label", label)
    answers.where(F.col("label") == "Unknown").write.parquet(f"{run}/unlisted_replies")
    scalar_lookup(segments, answers, "title", "label", "theme").select("segment_id", "name", "theme").write.parquet(f"{run}/segments")
    labelled = spark.read.parquet(f"{run}/segments")
    value_counts(labelled, ["theme"]).write.parquet(f"{run}/theme_counts")
    return labelled


# ---- reference SQL (DuckDB, tables registered as views under their names) ---------

_FACT_SQL = """
  SELECT ap.actor_id, ap.appearance_id, ap.segment_id, sg.episode_id, ep.season_id, a.gender, ap.capacity
  FROM appearances ap
  JOIN actors a ON a.actor_id = ap.actor_id
  JOIN segments sg ON sg.segment_id = ap.segment_id
  JOIN episodes ep ON ep.episode_id = sg.episode_id
  JOIN seasons se ON se.season_id = ep.season_id
"""

_ACTOR_PRODUCT_SQL = f"""
  SELECT f.appearance_id, f.actor_id, a.actor_name, f.gender, f.capacity,
         make_date(se.year, 1, 1) AS season_year, f.episode_id
  FROM ({_FACT_SQL}) f JOIN actors a USING (actor_id) JOIN seasons se USING (season_id)
"""

_SEGMENT_PRODUCT_SQL = f"""
  WITH f AS (SELECT DISTINCT segment_id, episode_id, season_id FROM ({_FACT_SQL})),
  cnt AS (SELECT episode_id, count(DISTINCT segment_id) AS num_segments_in_episode FROM segments GROUP BY episode_id)
  SELECT f.segment_id, f.episode_id, TRY_CAST(ep.aired_at AS TIMESTAMP) AS episode_aired_at,
         ep.episode_order_in_season, sg.name AS segment_name, sg.category AS segment_category,
         make_date(se.year, 1, 1) AS season_year, se.num_episode_in_season AS season_num_episode_in_season,
         cnt.num_segments_in_episode
  FROM f JOIN segments sg ON sg.segment_id = f.segment_id
  JOIN episodes ep ON ep.episode_id = f.episode_id
  JOIN cnt ON cnt.episode_id = f.episode_id
  JOIN seasons se ON se.season_id = f.season_id
"""

SHOW_STAR_SCHEMA_BUILD_SQL = _FACT_SQL

SHOW_EPISODE_DIMENSION_SQL = """
  SELECT ep.episode_id, ep.aired_at AS episode_aired_at, ep.season_id, ep.episode_order_in_season,
         c.n AS num_segments_in_episode
  FROM episodes ep JOIN (SELECT episode_id, count(DISTINCT segment_id) AS n FROM segments GROUP BY 1) c
    ON c.episode_id = ep.episode_id
"""

SHOW_ACTOR_PRODUCT_SQL = _ACTOR_PRODUCT_SQL

SHOW_SEGMENT_PRODUCT_SQL = _SEGMENT_PRODUCT_SQL

_SCOPED_SQL = f"""
  SELECT 'all' AS scope, * FROM ({_ACTOR_PRODUCT_SQL})
  UNION ALL SELECT 'cast', * FROM ({_ACTOR_PRODUCT_SQL}) WHERE capacity = 'cast'
  UNION ALL SELECT 'host', * FROM ({_ACTOR_PRODUCT_SQL}) WHERE capacity = 'host'
"""

SHOW_TOP_PARTICIPANTS_SQL = f"""
  WITH c AS (SELECT scope, actor_id, any_value(actor_name) AS actor_name, count(DISTINCT episode_id) AS episodes
             FROM ({_SCOPED_SQL}) GROUP BY scope, actor_id),
  r AS (SELECT *, row_number() OVER (PARTITION BY scope ORDER BY episodes DESC, actor_id) AS rank FROM c)
  SELECT scope, CAST(rank AS INTEGER) AS rank, actor_id, actor_name, episodes FROM r WHERE rank <= 5
"""

SHOW_GENDER_RATIO_BY_YEAR_SQL = f"""
  SELECT season_year, scope, count(*) FILTER (WHERE gender = 'female') AS female,
         count(*) FILTER (WHERE gender = 'male') AS male,
         CAST(count(*) FILTER (WHERE gender = 'female') AS DOUBLE)
           / greatest(count(*) FILTER (WHERE gender = 'male'), 1) AS ratio
  FROM ({_SCOPED_SQL}) GROUP BY season_year, scope
"""

SHOW_SEGMENTS_PER_EPISODE_SQL = f"""
  SELECT DISTINCT episode_id, season_year, episode_aired_at, num_segments_in_episode
  FROM ({_SEGMENT_PRODUCT_SQL}) ORDER BY episode_id
"""

SHOW_TERM_MENTIONS_BY_YEAR_SQL = f"""
  SELECT season_year, count(DISTINCT segment_id) AS segments
  FROM ({_SEGMENT_PRODUCT_SQL}) WHERE contains(segment_name, 'Mayor Brackwell') GROUP BY season_year
"""

SHOW_REFERENTIAL_CHECK_SQL = """
  SELECT 'foreign_key' AS "check", 'appearances' AS table_name, 'actor_id' AS column_name,
         count(*) AS violations FROM appearances WHERE actor_id IS NOT NULL
         AND actor_id NOT IN (SELECT actor_id FROM actors WHERE actor_id IS NOT NULL)
  UNION ALL SELECT 'foreign_key', 'appearances', 'segment_id', count(*) FROM appearances
         WHERE segment_id IS NOT NULL AND segment_id NOT IN (SELECT segment_id FROM segments WHERE segment_id IS NOT NULL)
  UNION ALL SELECT 'foreign_key', 'segments', 'episode_id', count(*) FROM segments
         WHERE episode_id IS NOT NULL AND episode_id NOT IN (SELECT episode_id FROM episodes WHERE episode_id IS NOT NULL)
  UNION ALL SELECT 'foreign_key', 'episodes', 'season_id', count(*) FROM episodes
         WHERE season_id IS NOT NULL AND season_id NOT IN (SELECT season_id FROM seasons WHERE season_id IS NOT NULL)
  UNION ALL SELECT 'primary_key', 'actors', 'actor_id', count(*) FROM
         (SELECT actor_id FROM actors WHERE actor_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'primary_key', 'appearances', 'appearance_id', count(*) FROM
         (SELECT appearance_id FROM appearances WHERE appearance_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'primary_key', 'segments', 'segment_id', count(*) FROM
         (SELECT segment_id FROM segments WHERE segment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'primary_key', 'episodes', 'episode_id', count(*) FROM
         (SELECT episode_id FROM episodes WHERE episode_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'primary_key', 'seasons', 'season_id', count(*) FROM
         (SELECT season_id FROM seasons WHERE season_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
"""

SHOW_LONG_SERVING_ACTORS_SQL = f"""
  SELECT f.actor_id, any_value(a.actor_name) AS actor_name, count(DISTINCT f.season_id) AS seasons,
         count(DISTINCT f.episode_id) AS episodes, count(*) AS appearances
  FROM ({_FACT_SQL}) f JOIN actors a USING (actor_id)
  GROUP BY f.actor_id HAVING count(DISTINCT f.season_id) >= 10
"""


def show_actor_capacity_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per actor, appearances in each capacity and their share of the actor's appearances (NULL capacity kept)."""
    product = show_actor_product(spark, folder)
    counts = product.groupBy("actor_id", "capacity").agg(F.count(F.lit(1)).alias("appearances"))
    totals = counts.groupBy("actor_id").agg(F.sum("appearances").alias("_total"))
    return counts.join(totals, "actor_id").select(
        "actor_id", "capacity", "appearances", (F.col("appearances") / F.col("_total")).cast("double").alias("share"))


SHOW_ACTOR_CAPACITY_MIX_SQL = f"""
  WITH c AS (SELECT actor_id, capacity, count(*) AS appearances FROM ({_ACTOR_PRODUCT_SQL}) GROUP BY 1, 2)
  SELECT actor_id, capacity, appearances, appearances / sum(appearances) OVER (PARTITION BY actor_id) AS share FROM c
"""
