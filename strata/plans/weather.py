"""Weather reports: nested surface and ship observations queried and updated as documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import documents as D
from strata.operators.profile import correlation_matrix
from strata.operators.relational import rank_rows
from strata.session import new_location
from strata.sources.files import read_table, write_documents

_V = "struct<value:double,quality:string>"
WEATHER_SCHEMA = (
    "_id string, st string, ts timestamp, position struct<type:string,coordinates:array<double>>, elevation int, "
    "callLetters string, qualityControlProcess string, dataSource string, type string, "
    f"airTemperature {_V}, dewPoint {_V}, pressure {_V}, "
    "wind struct<direction:struct<angle:int,quality:string>,type:string,speed:struct<rate:double,quality:string>>, "
    "visibility struct<distance:struct<value:int,quality:string>,variability:struct<value:string,quality:string>>, "
    "skyCondition struct<ceilingHeight:struct<value:int,quality:string,determination:string>,cavok:string>, "
    "sections array<string>, precipitationEstimatedObservation struct<discrepancy:string,estimatedWaterDepth:int>, "
    "waveMeasurement struct<method:string,waves:struct<period:int,height:double,quality:string>,"
    "seaState:struct<code:string,quality:string>>, "
    "pastWeatherObservationManual array<struct<atmosphericCondition:struct<value:string,quality:string>,"
    "period:struct<value:int,quality:string>>>, "
    "presentWeatherObservationManual array<struct<condition:string,quality:string>>"
)

MISSING_ELEVATION = 9999


def reports(spark: SparkSession, folder: str) -> DataFrame:
    """The collection read with its nested schema (nested fields prune down to the scan)."""
    return read_table(spark, folder, "weather_reports", WEATHER_SCHEMA)


def _ranked(df: DataFrame, by, cols: list[str]) -> DataFrame:
    return rank_rows(df, by + [F.col("_id").asc()], "rank").select(*cols)


def weather_pressure_range(spark: SparkSession, folder: str) -> DataFrame:
    """Reports with pressure strictly between 1008 and 1050, ranked by pressure."""
    p = D.path("pressure.value")
    hits = D.find(reports(spark, folder), (p > 1008) & (p < 1050))
    return _ranked(hits, [p.asc()], ["rank", "pressure", "ts"])


def weather_call_letters_either(spark: SparkSession, folder: str) -> DataFrame:
    """Reports whose call letters are VC42 or TQBX."""
    c = F.col("callLetters")
    return D.find(reports(spark, folder), (c == "VC42") | (c == "TQBX"), ["_id", "ts", "callLetters", "type"])


def weather_windy_low_dewpoint_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Reports with wind rate above 12 and dew-point quality '9', ranked by wind rate."""
    rate = D.path("wind.speed.rate")
    hits = D.find(reports(spark, folder), (rate > 12) & (D.path("dewPoint.quality") == "9"))
    return _ranked(hits, [rate.asc()], ["_id", "rank", "wind", "dewPoint"])


def weather_discrepancy_or_cold(spark: SparkSession, folder: str) -> DataFrame:
    """Reports with discrepancy '2' or a temperature just below zero, ranked by temperature."""
    t = D.path("airTemperature.value")
    cond = (D.path("precipitationEstimatedObservation.discrepancy") == "2") | ((t > -5.0) & (t < 0))
    hits = D.find(reports(spark, folder), cond)
    return _ranked(hits, [t.asc_nulls_first()], ["_id", "rank", "precipitationEstimatedObservation", "airTemperature", "ts"])


def weather_low_ceiling(spark: SparkSession, folder: str) -> DataFrame:
    """Reports with a cloud ceiling below 50000, with sky and visibility, ranked by ceiling."""
    h = D.path("skyCondition.ceilingHeight.value")
    hits = D.find(reports(spark, folder), h < 50000)
    return _ranked(hits, [h.asc()], ["_id", "rank", "skyCondition", "ts", "visibility"])


def weather_first_past_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Reports whose first manual past-weather entry has condition '0'."""
    cond = D.path("pastWeatherObservationManual.0.atmosphericCondition.value") == "0"
    return D.find(reports(spark, folder), cond, ["pastWeatherObservationManual", "precipitationEstimatedObservation",
                                                  "presentWeatherObservationManual"])


def weather_present_condition_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Reports whose first present-weather code is '05' and wave period exceeds 3."""
    cond = ((D.path("presentWeatherObservationManual.0.condition") == "05")
            & (D.path("waveMeasurement.waves.period") > 3))
    return D.find(reports(spark, folder), cond, ["_id", "presentWeatherObservationManual",
                                                  "pastWeatherObservationManual", "waveMeasurement", "ts"])


def weather_fourth_section_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Reports whose fourth section is MD1, temperature above 200 and cavok 'N'."""
    t = D.path("airTemperature.value")
    cond = (D.path("sections.3") == "MD1") & (t > 200) & (D.path("skyCondition.cavok") == "N")
    hits = D.find(reports(spark, folder), cond)
    return _ranked(hits, [t.asc()], ["_id", "rank", "sections", "airTemperature", "skyCondition", "ts", "wind"])


def weather_past_period_or_latitude(spark: SparkSession, folder: str) -> DataFrame:
    """Reports whose first past period is in (2, 6) or latitude in (50, 62), ranked by period."""
    period = D.path("pastWeatherObservationManual.0.period.value")
    lat = D.path("position.coordinates.1")
    hits = D.find(reports(spark, folder), ((period > 2) & (period < 6)) | ((lat > 50) & (lat < 62)))
    return _ranked(hits, [period.asc_nulls_first()],
                   ["rank", "pastWeatherObservationManual", "position", "presentWeatherObservationManual"])


def weather_within_box(spark: SparkSession, folder: str) -> DataFrame:
    """Reports inside a longitude-latitude box with their measurements, ranked by longitude."""
    coords = D.path("position.coordinates")
    hits = D.find(reports(spark, folder), D.within_box(coords, (-141.0, -52.6), (41.6, 83.2)))
    hits = hits.withColumn("_lon", F.get(coords, 0)).withColumn("position", *D.project_paths(hits, {"position": ["coordinates"]}))
    return _ranked(hits, [F.col("_lon").asc()],
                   ["_id", "rank", "ts", "position", "elevation", "airTemperature", "dewPoint", "pressure", "wind",
                    "visibility", "skyCondition", "sections", "precipitationEstimatedObservation"])


# ---- mutations --------------------------------------------------------------

NEW_DOCUMENTS = [
    {"st": "x+11111-022222", "elevation": 9999, "callLetters": "QRST", "dataSource": "4", "type": "ZZ-01"},
    {"st": "x+10101-020202", "elevation": 9999, "callLetters": "MNOP", "qualityControlProcess": "V099", "dataSource": "4"},
    {"st": "x+30303-040404", "elevation": 9999, "callLetters": "MNOP", "qualityControlProcess": "V099", "dataSource": "4"},
    {"st": "x+50505-060606", "elevation": 9999, "callLetters": "MNOP", "qualityControlProcess": "V099", "dataSource": "4"},
    {"st": "x+70707-080808", "elevation": 9999, "callLetters": "AB12", "dataSource": "5", "type": "ZZ-02"},
    {"st": "x+90909-010101", "elevation": 9999, "callLetters": "CD34", "dataSource": "5", "type": "ZZ-02"},
    {"st": "x+12121-034343", "elevation": 9999, "callLetters": "EF56", "dataSource": "5", "type": "ZZ-02"},
]
_INSERT_COLUMNS = ["_id", "st", "elevation", "callLetters", "qualityControlProcess", "dataSource", "type"]


def weather_insert_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Insert seven documents with differing fields; new ids cannot collide with the 24-hex-digit ones."""
    docs = reports(spark, folder)
    rows = [{**{c: None for c in _INSERT_COLUMNS}, **d, "_id": f"ins-{i:06d}"} for i, d in enumerate(NEW_DOCUMENTS, 1)]
    new = spark.createDataFrame(rows, "_id string, st string, elevation int, callLetters string, "
                                      "qualityControlProcess string, dataSource string, type string")
    out = D.insert_documents(docs, new)
    path = new_location(spark, "weather_collection")
    write_documents(out, path)
    return spark.read.schema(WEATHER_SCHEMA).json(path).select(*_INSERT_COLUMNS)


def weather_set_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Field updates on one document and on all matches, with the new Review field as text."""
    docs = reports(spark, folder)
    first = D.nth_smallest_id(docs, n=1)
    out = D.set_fields(docs, F.col("_id") == F.lit(first), {"callLetters": F.lit("QZRT"), "dataSource": F.lit("3")})
    # Review holds a flag in one update and a text in another, so it is stored as text.
    out = D.set_fields(out, F.col("callLetters") == "VC42", {"Review": F.lit(True).cast("string")})
    out = D.set_fields(out, F.col("qualityControlProcess") == "V020", {"Review": F.lit("in-progress")})
    return out.select("_id", "callLetters", "dataSource", "qualityControlProcess", "Review")


def weather_push_section(spark: SparkSession, folder: str) -> DataFrame:
    """DP1 appended to the sections of the document with the smallest id."""
    docs = reports(spark, folder)
    first = D.nth_smallest_id(docs, n=1)
    return D.push_value(docs, F.col("_id") == F.lit(first), "sections", "DP1").select("_id", "sections")


def weather_nested_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections below the top level: how a ceiling was determined, the elevation as a third coordinate, and
    the quality of the first past observation's period."""
    docs = D.set_fields(reports(spark, folder), F.col("qualityControlProcess") == "V020",
                        {"skyCondition.ceilingHeight.determination": F.lit("C")})
    docs = D.push_value(docs, F.col("elevation") != MISSING_ELEVATION, "position.coordinates", F.col("elevation"))
    docs = D.set_fields(docs, F.size("pastWeatherObservationManual") > 0, {"pastWeatherObservationManual.0.period.quality": F.lit("9")})
    return docs.select("_id", "skyCondition", "position", "pastWeatherObservationManual")


def weather_delete_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids left after deleting one document by id and all documents matching two ranges."""
    docs = reports(spark, folder)
    second = D.nth_smallest_id(docs, n=2)
    out = D.delete_documents(docs, F.col("_id") == F.lit(second))
    lon = D.path("position.coordinates.0")
    out = D.delete_documents(out, (lon > -20.0) & (lon < -10.0))
    p = D.path("pressure.value")
    out = D.delete_documents(out, (p > 900) & (p < 970))
    return out.select("_id")


def weather_duplicate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of reports equal in every field but the id, with the id to keep."""
    return D.duplicate_groups(reports(spark, folder), "_id", ["st", "ts"]).select("keep_id", "st", "ts", "copies")


# Missing-value codes of the measured values.
MISSING_CODES = {"air_temperature": 999.9, "dew_point": 999.9, "pressure": 9999.9, "wind_rate": 999.9}


def weather_clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per distinct report: place, time and measures, with missing-value codes as nulls."""
    docs = reports(spark, folder)
    docs = docs.groupBy(*[c for c in docs.columns if c != "_id"]).agg(F.min("_id").alias("_id"))
    spot = F.col("position.coordinates")
    place = [F.when(F.size(spot) >= 2, F.get(spot, i)).alias(c) for i, c in enumerate(["lon", "lat"])]
    measures = {  # column: path, code for a missing value
        "elevation": ("elevation", 9999), "air_temperature": ("airTemperature.value", 999.9), "dew_point": ("dewPoint.value", 999.9),
        "pressure": ("pressure.value", 9999.9), "wind_angle": ("wind.direction.angle", 999), "wind_rate": ("wind.speed.rate", 999.9),
        "visibility": ("visibility.distance.value", 999999), "ceiling": ("skyCondition.ceilingHeight.value", 99999)}
    return docs.select("_id", "st", "ts", *place, *[F.nullif(F.col(p), F.lit(code)).alias(c) for c, (p, code) in measures.items()])


def weather_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of four measurements, missing-value codes excluded, partners ranked."""
    docs = reports(spark, folder)
    raw = {"air_temperature": D.path("airTemperature.value"), "dew_point": D.path("dewPoint.value"),
           "pressure": D.path("pressure.value"), "wind_rate": D.path("wind.speed.rate")}
    measures = {k: F.when(v != F.lit(MISSING_CODES[k]), v) for k, v in raw.items()}
    return correlation_matrix(docs, measures).select("left", "right", "r", "pairs", F.col("rank").cast("int"))


# ---- reference SQL ---------------------------------------------------------------

WEATHER_PRESSURE_RANGE_SQL = """
  SELECT row_number() OVER (ORDER BY pressure.value, _id) AS rank, pressure, ts FROM weather_reports
  WHERE pressure.value > 1008 AND pressure.value < 1050
"""

WEATHER_CALL_LETTERS_EITHER_SQL = """
  SELECT _id, ts, callLetters, type FROM weather_reports WHERE callLetters = 'VC42' OR callLetters = 'TQBX'
"""

WEATHER_WINDY_LOW_DEWPOINT_QUALITY_SQL = """
  SELECT _id, row_number() OVER (ORDER BY wind.speed.rate, _id) AS rank, wind, dewPoint FROM weather_reports
  WHERE wind.speed.rate > 12 AND dewPoint.quality = '9'
"""

WEATHER_DISCREPANCY_OR_COLD_SQL = """
  SELECT _id, row_number() OVER (ORDER BY airTemperature.value ASC NULLS FIRST, _id) AS rank,
         precipitationEstimatedObservation, airTemperature, ts FROM weather_reports
  WHERE precipitationEstimatedObservation.discrepancy = '2' OR (airTemperature.value > -5.0 AND airTemperature.value < 0)
"""

WEATHER_LOW_CEILING_SQL = """
  SELECT _id, row_number() OVER (ORDER BY skyCondition.ceilingHeight.value, _id) AS rank, skyCondition, ts, visibility
  FROM weather_reports WHERE skyCondition.ceilingHeight.value < 50000
"""

WEATHER_FIRST_PAST_CONDITION_SQL = """
  SELECT pastWeatherObservationManual, precipitationEstimatedObservation, presentWeatherObservationManual
  FROM weather_reports WHERE pastWeatherObservationManual[1].atmosphericCondition.value = '0'
"""

WEATHER_PRESENT_CONDITION_WAVES_SQL = """
  SELECT _id, presentWeatherObservationManual, pastWeatherObservationManual, waveMeasurement, ts
  FROM weather_reports WHERE presentWeatherObservationManual[1].condition = '05' AND waveMeasurement.waves.period > 3
"""

WEATHER_FOURTH_SECTION_HOT_SQL = """
  SELECT _id, row_number() OVER (ORDER BY airTemperature.value, _id) AS rank, sections, airTemperature,
         skyCondition, ts, wind
  FROM weather_reports WHERE sections[4] = 'MD1' AND airTemperature.value > 200 AND skyCondition.cavok = 'N'
"""

WEATHER_PAST_PERIOD_OR_LATITUDE_SQL = """
  SELECT row_number() OVER (ORDER BY pastWeatherObservationManual[1].period.value ASC NULLS FIRST, _id) AS rank,
         pastWeatherObservationManual, position, presentWeatherObservationManual
  FROM weather_reports
  WHERE (pastWeatherObservationManual[1].period.value > 2 AND pastWeatherObservationManual[1].period.value < 6)
     OR (position.coordinates[2] > 50 AND position.coordinates[2] < 62)
"""

WEATHER_WITHIN_BOX_SQL = """
  SELECT _id, row_number() OVER (ORDER BY position.coordinates[1], _id) AS rank, ts,
         CASE WHEN position IS NOT NULL THEN {'coordinates': position.coordinates} END AS position,
         elevation, airTemperature, dewPoint, pressure, wind, visibility, skyCondition, sections,
         precipitationEstimatedObservation
  FROM weather_reports
  WHERE position.coordinates[1] > -141.0 AND position.coordinates[1] < -52.6
    AND position.coordinates[2] > 41.6 AND position.coordinates[2] < 83.2
"""

WEATHER_SET_FIELDS_SQL = """
  WITH f AS (SELECT min(_id) AS first_id FROM weather_reports),
  s1 AS (SELECT _id, CASE WHEN _id = first_id THEN 'QZRT' ELSE callLetters END AS callLetters,
                CASE WHEN _id = first_id THEN '3' ELSE dataSource END AS dataSource, qualityControlProcess
         FROM weather_reports, f)
  SELECT _id, callLetters, dataSource, qualityControlProcess,
         CASE WHEN qualityControlProcess = 'V020' THEN 'in-progress' WHEN callLetters = 'VC42' THEN 'true' END AS Review
  FROM s1
"""

WEATHER_PUSH_SECTION_SQL = """
  SELECT _id, CASE WHEN _id = (SELECT min(_id) FROM weather_reports)
                   THEN list_append(coalesce(sections, []::VARCHAR[]), 'DP1') ELSE sections END AS sections
  FROM weather_reports
"""

WEATHER_DELETE_DOCUMENTS_SQL = """
  SELECT _id FROM weather_reports
  WHERE _id <> (SELECT _id FROM weather_reports ORDER BY _id LIMIT 1 OFFSET 1)
    AND NOT coalesce(position.coordinates[1] > -20.0 AND position.coordinates[1] < -10.0, false)
    AND NOT coalesce(pressure.value > 900 AND pressure.value < 970, false)
"""

WEATHER_DUPLICATE_REPORTS_SQL = """
  SELECT min(_id) AS keep_id, st, ts, count(*) AS copies FROM weather_reports
  GROUP BY st, ts, position, elevation, callLetters, qualityControlProcess, dataSource, type, airTemperature,
           dewPoint, pressure, wind, visibility, skyCondition, sections, precipitationEstimatedObservation,
           waveMeasurement, pastWeatherObservationManual, presentWeatherObservationManual
  HAVING count(*) > 1
"""


def _corr_sql() -> str:
    names = list(MISSING_CODES)
    src = {"air_temperature": "airTemperature.value", "dew_point": "dewPoint.value", "pressure": "pressure.value",
           "wind_rate": "wind.speed.rate"}
    m = ", ".join(f"CASE WHEN {src[n]} <> {MISSING_CODES[n]} THEN {src[n]} END AS {n}" for n in names)
    pairs = "\n UNION ALL ".join(
        f"SELECT '{a}' AS \"left\", '{b}' AS \"right\", "
        f"CASE WHEN var_pop({a}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) > 0 "
        f"AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) > 0 THEN corr({a}, {b}) END AS r, "
        f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS pairs FROM m"
        for a in names for b in names if a != b)
    return (f"WITH m AS (SELECT {m} FROM weather_reports), p AS ({pairs}) "
            "SELECT \"left\", \"right\", r, pairs, CAST(row_number() OVER (PARTITION BY \"left\" "
            "ORDER BY abs(r) DESC NULLS LAST, \"right\") AS INTEGER) AS rank FROM p")


WEATHER_CORRELATION_MATRIX_SQL = _corr_sql()

WEATHER_INSERT_DOCUMENTS_SQL = (
    "SELECT _id, st, elevation, callLetters, qualityControlProcess, dataSource, type FROM weather_reports\n"
    + "".join(
        f"UNION ALL SELECT 'ins-{i:06d}', '{d['st']}', {d['elevation']}, '{d['callLetters']}', "
        + (f"'{d['qualityControlProcess']}'" if "qualityControlProcess" in d else "NULL")
        + f", '{d['dataSource']}', " + (f"'{d['type']}'" if "type" in d else "NULL") + "\n"
        for i, d in enumerate(NEW_DOCUMENTS, 1)))


def weather_station_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: reports, mean air temperature and highest wind rate, missing-value codes excluded."""
    docs = reports(spark, folder)
    temp = F.when(D.path("airTemperature.value") != F.lit(MISSING_CODES["air_temperature"]), D.path("airTemperature.value"))
    wind = F.when(D.path("wind.speed.rate") != F.lit(MISSING_CODES["wind_rate"]), D.path("wind.speed.rate"))
    return docs.groupBy("st").agg(F.count(F.lit(1)).alias("reports"), F.avg(temp).alias("mean_air_temperature"),
                                  F.max(wind).alias("max_wind_rate"))


WEATHER_STATION_SUMMARY_SQL = """
  SELECT st, count(*) AS reports,
         avg(CASE WHEN airTemperature.value <> 999.9 THEN airTemperature.value END) AS mean_air_temperature,
         max(CASE WHEN wind.speed.rate <> 999.9 THEN wind.speed.rate END) AS max_wind_rate
  FROM weather_reports GROUP BY st
"""

WEATHER_CLEAN_OBSERVATIONS_SQL = """
  WITH g AS (SELECT min(_id) AS _id, * EXCLUDE (_id) FROM weather_reports GROUP BY ALL)
  SELECT _id, st, ts, CASE WHEN len(position.coordinates) >= 2 THEN position.coordinates[1] END AS lon,
         CASE WHEN len(position.coordinates) >= 2 THEN position.coordinates[2] END AS lat,
         nullif(elevation, 9999) AS elevation, nullif(airTemperature.value, 999.9) AS air_temperature,
         nullif(dewPoint.value, 999.9) AS dew_point, nullif(pressure.value, 9999.9) AS pressure,
         nullif(wind.direction.angle, 999) AS wind_angle, nullif(wind.speed.rate, 999.9) AS wind_rate,
         nullif(visibility.distance.value, 999999) AS visibility, nullif(skyCondition.ceilingHeight.value, 99999) AS ceiling
  FROM g
"""

WEATHER_NESTED_UPDATES_SQL = """
  SELECT _id,
    CASE WHEN qualityControlProcess = 'V020' THEN {'ceilingHeight': {'value': skyCondition.ceilingHeight.value,
      'quality': skyCondition.ceilingHeight.quality, 'determination': 'C'}, 'cavok': skyCondition.cavok} ELSE skyCondition END AS skyCondition,
    CASE WHEN elevation <> 9999 THEN {'type': position.type,
      'coordinates': list_append(coalesce(position.coordinates, []), CAST(elevation AS DOUBLE))} ELSE position END AS position,
    CASE WHEN len(pastWeatherObservationManual) > 0 THEN list_concat(
      [{'atmosphericCondition': pastWeatherObservationManual[1].atmosphericCondition,
        'period': {'value': pastWeatherObservationManual[1].period.value, 'quality': '9'}}],
      pastWeatherObservationManual[2:]) ELSE pastWeatherObservationManual END AS pastWeatherObservationManual
  FROM weather_reports
"""
