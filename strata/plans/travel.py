"""Travel stores: shoppers (people), reservations (lodging) and tickets (flights).

Load with declared schemas, check declared constraints, answer the
cross-store questions, mutate tables by writing their next state, and copy
a store through JDBC.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.scalar import cast_columns
from strata.operators import constraints as C
from strata.operators import profile as A
from strata.operators.joins import pair_totals
from strata.operators.ordering import assign_ids
from strata.operators.tables import alter_columns, delete_where
from strata.session import new_location
from strata.sources import jdbc
from strata.sources.catalog import federated_query, load_schema, schema_inventory
from strata.sources.files import load_typed_csv, read_table, write_csv
from strata.sources.synth import generate_table, uniform_date, uniform_decimal, uniform_int, sample_foreign_keys

SCHEMAS = {
    "shoppers": "cust_id bigint, first_name string, last_name string, company string, street_1 string, "
                "street_2 string, city string, county string, state string, zip string, phone_1 string, "
                "phone_2 string, email string",
    "reservations": "res_id bigint, cust_id bigint, prp_nm string, prp_ch string, adr_line_1 string, "
                    "adr_line_2 string, city string, state string, postal_cd string, lat decimal(10,6), "
                    "long decimal(10,6), cnt_code string, arr_date date, dep_date date, pmt_amt decimal(12,2)",
    "tickets": "tck_id string, _id string, cust_id bigint, airline string, flight_nm bigint, dep_airport string, "
               "arr_airport string, dep_date date, dep_time timestamp_ntz, arr_date date, arr_time timestamp_ntz, "
               "stops string, tik_amt bigint, curr_code string",
}
PRIMARY_KEYS = {"shoppers": "cust_id", "reservations": "res_id", "tickets": "tck_id"}
OPTIONAL = {"street_2", "phone_2", "adr_line_2", "_id"}
# Declared maximum lengths (characters) of the shopper text columns.
SHOPPER_MAX_LENGTHS = {"first_name": 20, "last_name": 23, "company": 40, "street_1": 41, "street_2": 41,
                       "city": 29, "county": 30, "state": 2, "zip": 5, "phone_1": 12, "phone_2": 12, "email": 44}


def stores(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three stores read with their declared schemas (a type mismatch fails the read)."""
    return {name: read_table(spark, folder, name, schema) for name, schema in SCHEMAS.items()}


def _required(table: str) -> list[str]:
    return [c.split()[0] for c in SCHEMAS[table].split(", ") if c.split()[0] not in OPTIONAL]


def _columns(table: str) -> list[str]:
    return [c.split()[0] for c in SCHEMAS[table].split(", ")]


def constraint_report(t: dict[str, DataFrame]) -> DataFrame:
    """Violation counts for every declared (table, column, rule), zero counts included."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        parts.append(C.unique_violations(t[table], key).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.lit("primary_key").alias("rule"),
            "violations"))
    for table in ("reservations", "tickets"):
        parts.append(C.foreign_key_violations(t[table], t["shoppers"], "cust_id", "cust_id").select(
            F.lit(table).alias("table_name"), F.lit("cust_id").alias("column_name"), F.lit("foreign_key").alias("rule"),
            "violations"))
    for table in SCHEMAS:
        lengths = SHOPPER_MAX_LENGTHS if table == "shoppers" else {}
        parts.append(C.check_columns(t[table], _required(table), lengths).select(
            F.lit(table).alias("table_name"), "column_name", "rule", "violations"))
    return C.union_all(parts)


def offending_rows(t: dict[str, DataFrame]) -> DataFrame:
    """Every row that breaks a rule, as (table, row id, column, rule) and the row itself as JSON."""
    whole = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    t, parts = {name: df.withColumn("row", whole) for name, df in t.items()}, []
    for table, key in PRIMARY_KEYS.items():
        lengths = SHOPPER_MAX_LENGTHS if table == "shoppers" else {}
        cells = C.column_violations(t[table], key, _required(table), lengths, keep=("row",))
        parts.append(cells.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_id"),
                                  "column_name", "rule", "row"))
        dup_keys = C.check_unique(t[table], key).select(key)
        parts.append(t[table].join(dup_keys, key, "left_semi").select(
            F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_id"),
            F.lit(key).alias("column_name"), F.lit("primary_key").alias("rule"), "row"))
    for table in ("reservations", "tickets"):
        key = PRIMARY_KEYS[table]
        parts.append(C.check_foreign_key(t[table], t["shoppers"], "cust_id", "cust_id").select(
            F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_id"),
            F.lit("cust_id").alias("column_name"), F.lit("foreign_key").alias("rule"), "row"))
    return C.union_all(parts)


def travel_store_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stores, keep every row, and report and list what breaks the declared rules.

    Writes: one table per store, the violation report, the offending rows
    with their rule, and a CSV export of each store with a fixed column order.
    """
    run = new_location(spark, "travel_load")
    loaded = {}
    for name, df in stores(spark, folder).items():
        df.write.mode("overwrite").parquet(f"{run}/tables/{name}")
        loaded[name] = spark.read.parquet(f"{run}/tables/{name}")
        write_csv(loaded[name], f"{run}/export/{name}", _columns(name))
    report = constraint_report(loaded)
    report.write.mode("overwrite").parquet(f"{run}/violations")
    offending_rows(loaded).write.mode("overwrite").parquet(f"{run}/offending_rows")
    return spark.read.parquet(f"{run}/violations")


def shopper_column_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every shopper cell breaking the not-null or maximum-length rule, with the value's length."""
    shoppers = stores(spark, folder)["shoppers"]
    return C.column_violations(shoppers, "cust_id", _required("shoppers"), SHOPPER_MAX_LENGTHS)


def orphan_customer_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Reservations and tickets whose customer id matches no shopper."""
    t = stores(spark, folder)
    res = C.check_foreign_key(t["reservations"], t["shoppers"], "cust_id", "cust_id").select(
        F.lit("reservations").alias("source"), F.col("res_id").cast("string").alias("row_id"), "cust_id")
    tck = C.check_foreign_key(t["tickets"], t["shoppers"], "cust_id", "cust_id").select(
        F.lit("tickets").alias("source"), F.col("tck_id").alias("row_id"), "cust_id")
    return res.unionByName(tck)


def shoppers_other_city_currency(spark: SparkSession, folder: str, currency: str = "MNT", n: int = 5) -> DataFrame:
    """Per shopper, (reservation, ticket) pairs with the reservation outside the shopper's city and the
    ticket paid in ``currency``; counted after the fan-out, without forming the pairs."""
    t = stores(spark, folder)
    shoppers = t["shoppers"].select("cust_id", "email", F.col("city").alias("home_city"))
    away = t["reservations"].select("cust_id", "city").join(shoppers.select("cust_id", "home_city"), "cust_id") \
        .where(F.col("city") != F.col("home_city"))
    paid = t["tickets"].where(F.col("curr_code") == F.lit(currency)).select("cust_id")
    counts = pair_totals(away, paid, "cust_id").select("cust_id", F.col("pairs").alias("reservation_count"))
    return (counts.join(shoppers, "cust_id", "inner").orderBy("cust_id").limit(n)
            .select("cust_id", "email", "reservation_count"))


def nonstop_tickets_in_range(spark: SparkSession, folder: str, airline: str = "Larkspur Air",
                             stops: str = "non-stop", start: dt.date = dt.date(2020, 1, 1),
                             end: dt.date = dt.date(2024, 12, 31), n: int = 5) -> DataFrame:
    """The earliest five non-stop tickets of one airline departing in a date range, with emails."""
    t = stores(spark, folder)
    picked = t["tickets"].where((F.col("airline") == airline) & (F.col("stops") == stops)
                                & F.col("dep_date").between(F.lit(start), F.lit(end)))
    joined = picked.join(t["shoppers"].select("cust_id", "email"), "cust_id", "inner")
    return joined.orderBy("dep_date", "tck_id").limit(n).select("tck_id", "cust_id", "email", "dep_airport", "dep_date")


def matched_trip_totals(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Top shoppers by lodging plus ticket spend over reservation-ticket pairs whose dates meet.

    A pair qualifies when the stay ends on the ticket's arrival day or starts
    on its departure day; each side's amount counts once per pair. The OR is
    evaluated by inclusion-exclusion over per-(shopper, date) aggregates.
    """
    t = stores(spark, folder)
    members = t["shoppers"].select("cust_id", "email")
    res = t["reservations"].join(members.select("cust_id"), "cust_id", "left_semi")
    tck = t["tickets"].join(members.select("cust_id"), "cust_id", "left_semi")
    totals = pair_totals(res, tck, "cust_id", any_of=[[("dep_date", "arr_date")], [("arr_date", "dep_date")]],
                         left_value="pmt_amt", right_value="tik_amt")
    out = totals.select(
        "cust_id",
        F.col("left_sum").cast("decimal(22,2)").alias("pmt_amt"),
        F.col("right_sum").cast("long").alias("tik_amt"),
    ).withColumn("trip_amount", (F.col("pmt_amt") + F.col("tik_amt")).cast("decimal(23,2)"))
    return (out.join(members, "cust_id", "inner").orderBy(F.desc("trip_amount"), "cust_id").limit(n)
            .select("cust_id", "email", "trip_amount", "pmt_amt", "tik_amt"))


def trips(bookings: DataFrame, key: str, start: str, end: str, sums: list[str]) -> DataFrame:
    """(key, start_date, end_date, sums): spans of days that share a day, directly or by a chain, put together.

    Spans that begin on one day share it, so they are added up first. A key then has at most one row a day,
    however many bookings it has.
    """
    first, last = F.least(start, end), F.greatest(start, end)
    days = bookings.groupBy(key, first.alias("_first")).agg(F.max(last).alias("_last"), *[F.sum(c).alias(c) for c in sums])
    by_day = Window.partitionBy(key).orderBy("_first")
    reached = F.max("_last").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("_first") <= reached, 0).otherwise(1)
    numbered = days.withColumn("_begins", begins).withColumn("_trip", F.sum("_begins").over(by_day))
    return numbered.groupBy(key, "_trip").agg(F.min("_first").alias("start_date"), F.max("_last").alias("end_date"),
                                              *[F.sum(c).alias(c) for c in sums]).drop("_trip")


def shopper_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each shopper's lodging and flight bookings put together into trips."""
    t = stores(spark, folder)
    columns = "cust_id", "arr_date", "dep_date"
    stays = t["reservations"].select(*columns, F.lit(1).alias("stays"), F.lit(0).alias("flights"), "pmt_amt")
    flights = t["tickets"].select(*columns, F.lit(0).alias("stays"), F.lit(1).alias("flights"), F.lit(0).cast("decimal(12,2)").alias("pmt_amt"))
    found = trips(stays.unionByName(flights), "cust_id", "arr_date", "dep_date", ["stays", "flights", "pmt_amt"])
    return found.withColumn("pmt_amt", F.col("pmt_amt").cast("decimal(22,2)"))


def travel_catalog_reload(spark: SparkSession, loads: list[dict[str, DataFrame]]) -> DataFrame:
    """Load the stores into the catalog schema ``travel``, once for each of ``loads``, and return its inventory.

    A load that fails leaves its table as it was. What became of each load is written to the shared folder.
    """
    report = [(n, *row) for n, tables in enumerate(loads, 1) for row in load_schema(spark, "travel", tables, PRIMARY_KEYS)]
    spark.createDataFrame(report, "load int, table_name string, loaded boolean, reason string").write.parquet(
        f"{new_location(spark, 'travel_loads')}/report")
    return schema_inventory(spark, "travel")


def delete_airline_tickets(spark: SparkSession, folder: str, airline: str = "Saltmarsh Aviation") -> DataFrame:
    """Next state of the tickets table without one airline; written to a new table, then read back."""
    tickets = stores(spark, folder)["tickets"]
    path = new_location(spark, "tickets")
    delete_where(tickets, F.col("airline") == F.lit(airline)).write.parquet(path)
    return spark.read.parquet(path)


def shoppers_add_point_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Shoppers with two integer reward-point columns added when absent (NULL everywhere)."""
    shoppers = stores(spark, folder)["shoppers"]
    added = alter_columns(shoppers, add={"reservations_points": "int", "travel_points": "int"})
    return added.select("cust_id", "email", "reservations_points", "travel_points")


def shoppers_jdbc_round_trip(spark: SparkSession, folder: str, partitions: int = 4) -> DataFrame:
    """Write shoppers to an embedded relational table (replacing it) and read them back in cust_id ranges."""
    shoppers = stores(spark, folder)["shoppers"]
    url = jdbc.derby_memory_url("strata_travel")
    jdbc.write_jdbc(shoppers, url, "SHOPPERS", mode="overwrite", batchsize=500)
    back = jdbc.read_jdbc_balanced(spark, url, "SHOPPERS", "CUST_ID", partitions)
    return cast_columns(back.select(*_columns("shoppers")), dict(c.split() for c in SCHEMAS["shoppers"].split(", ")))


def shopper_bookings(spark: SparkSession, shoppers: DataFrame, reservations: DataFrame, tickets: DataFrame) -> DataFrame:
    """Each shopper's bookings and spending, whatever stores the tables are in. Each booking counts once."""
    return federated_query(spark, {"shopper_store": shoppers, "lodging_store": reservations, "flight_store": tickets},
                           SHOPPER_BOOKINGS)


SHOPPER_BOOKINGS = """
  WITH r AS (SELECT cust_id, count(*) AS n, sum(pmt_amt) AS paid FROM lodging_store GROUP BY cust_id),
       t AS (SELECT cust_id, count(*) AS n, sum(tik_amt) AS paid FROM flight_store GROUP BY cust_id),
       s AS (SELECT CAST(shopper_store.cust_id AS bigint) AS cust_id, CAST(email AS string) AS email,
                    coalesce(r.n, 0) AS reservations, coalesce(t.n, 0) AS tickets,
                    CAST(coalesce(r.paid, 0) AS decimal(22,2)) AS pmt_amt, coalesce(t.paid, 0) AS tik_amt
             FROM shopper_store LEFT JOIN r ON r.cust_id = shopper_store.cust_id
                  LEFT JOIN t ON t.cust_id = shopper_store.cust_id)
  SELECT *, CAST(pmt_amt + tik_amt AS decimal(23,2)) AS trip_amount FROM s
"""


def load_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of yearly exports of reservations in one scan, each as a table named after the end of its file's name.

    A cell that doesn't fit its type, or a missing one other than the second address line, fails the load.
    Loading again replaces the tables. Returns the rows of all tables with ``table_name``.
    """
    schema = SCHEMAS["reservations"]
    required = [c.split()[0] for c in schema.split(", ") if c.split()[0] not in OPTIONAL]
    rows = load_typed_csv(spark, folder, schema, required, by_file="table_name")
    for name in (r[0] for r in rows.select("table_name").distinct().collect()):  # one for each export
        rows.where(F.col("table_name") == name).drop("table_name").createOrReplaceTempView(f"`{name}`")
    return rows


def synthetic_reservations(spark: SparkSession, folder: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """Reproducible reservations for existing shoppers: drawn shopper, dates 1-14 days apart, payment."""
    shoppers = stores(spark, folder)["shoppers"].select("cust_id", "city")
    base = generate_table(spark, n, {
        "arr_date": uniform_date(seed, "arr_date", dt.date(2019, 1, 1), dt.date(2025, 6, 30)),
        "_stay": uniform_int(seed, "stay", 1, 14).cast("int"),
        "pmt_amt": uniform_decimal(seed, "pmt_amt", 50.0, 5000.0),
    })
    drawn = sample_foreign_keys(base, shoppers, ["cust_id", "city"], seed, child_id="id", column="cust_id")
    return drawn.select(F.col("id").alias("res_id"), "cust_id", "city", "arr_date",
                        F.date_add("arr_date", F.col("_stay")).alias("dep_date"), "pmt_amt")


def stay_age_by_postal_prefix(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 12, 31),
                              min_avg: float = 3.0) -> DataFrame:
    """Per two-character postal prefix: reservations and mean age in calendar years, high means kept."""
    res = stores(spark, folder)["reservations"]
    return A.average_age_by_prefix(res, "postal_cd", "arr_date", as_of.year, min_avg)


def dense_reservation_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Dense sequential numbers for reservations in arrival-date order, then by res_id."""
    res = stores(spark, folder)["reservations"].select("res_id", "arr_date")
    return assign_ids(res, ["arr_date", "res_id"], start=1, name="seq").select("res_id", "seq")


def describe_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum of payments and ticket amounts."""
    t = stores(spark, folder)
    return A.describe_frames({"pmt_amt": (t["reservations"], "pmt_amt"), "tik_amt": (t["tickets"], "tik_amt")})


def ticket_amount_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of ticket amounts, empty bins included."""
    return A.histogram(stores(spark, folder)["tickets"], "tik_amt", bins)


def payment_quartiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per country code from mergeable sketches (rank error 1/accuracy)."""
    res = stores(spark, folder)["reservations"]
    q = F.percentile_approx("pmt_amt", [0.25, 0.5, 0.75], accuracy)
    return res.groupBy("cnt_code").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "cnt_code", "rows", *[F.col("_q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(["q25", "q50", "q75"])])


def ticket_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per airline and number of stops, highest first."""
    return A.value_counts(stores(spark, folder)["tickets"], ["airline", "stops"], name="tickets")


# ---- reference SQL ---------------------------------------------------------------

_SHOPPER_REQUIRED = [c for c in _columns("shoppers") if c not in OPTIONAL]


def _report_sql() -> str:
    parts = []
    for table, key in PRIMARY_KEYS.items():
        parts.append(f"SELECT '{table}' AS table_name, '{key}' AS column_name, 'primary_key' AS rule, "
                     f"(SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL "
                     f"GROUP BY 1 HAVING count(*) > 1)) AS violations")
    for table in ("reservations", "tickets"):
        parts.append(f"SELECT '{table}', 'cust_id', 'foreign_key', (SELECT count(*) FROM {table} x "
                     f"WHERE x.cust_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.cust_id = x.cust_id))")
    for table in SCHEMAS:
        for c in _required(table):
            parts.append(f"SELECT '{table}', '{c}', 'not_null', (SELECT count(*) FROM {table} WHERE \"{c}\" IS NULL)")
    for c, n in SHOPPER_MAX_LENGTHS.items():
        parts.append(f"SELECT 'shoppers', '{c}', 'max_length', (SELECT count(*) FROM shoppers WHERE length({c}) > {n})")
    return "\nUNION ALL ".join(parts)


TRAVEL_STORE_LOAD_SQL = _report_sql()

SHOPPER_COLUMN_VIOLATIONS_SQL = "\nUNION ALL ".join(
    [f"SELECT cust_id, '{c}' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS length "
     f"FROM shoppers WHERE {c} IS NULL" for c in _SHOPPER_REQUIRED]
    + [f"SELECT cust_id, '{c}', 'max_length', CAST(length({c}) AS INTEGER) FROM shoppers WHERE length({c}) > {n}"
       for c, n in SHOPPER_MAX_LENGTHS.items()])

ORPHAN_CUSTOMER_REFS_SQL = """
  SELECT 'reservations' AS source, CAST(res_id AS VARCHAR) AS row_id, cust_id FROM reservations r
  WHERE cust_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.cust_id = r.cust_id)
  UNION ALL
  SELECT 'tickets', tck_id, cust_id FROM tickets t
  WHERE cust_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.cust_id = t.cust_id)
"""

DELETE_AIRLINE_TICKETS_SQL = """
  SELECT * FROM tickets WHERE NOT coalesce(airline = 'Saltmarsh Aviation', false)
"""

SHOPPERS_ADD_POINT_COLUMNS_SQL = """
  SELECT cust_id, email, CAST(NULL AS INTEGER) AS reservations_points, CAST(NULL AS INTEGER) AS travel_points
  FROM shoppers
"""

SHOPPERS_JDBC_ROUND_TRIP_SQL = "SELECT * FROM shoppers"

STAY_AGE_BY_POSTAL_PREFIX_SQL = """
  SELECT left(postal_cd, 2) AS prefix, count(*) AS reservations, avg(2025 - year(arr_date)) AS avg_age
  FROM reservations GROUP BY 1 HAVING avg(2025 - year(arr_date)) > 3.0
"""

DENSE_RESERVATION_NUMBERS_SQL = """
  SELECT res_id, row_number() OVER (ORDER BY arr_date, res_id) AS seq FROM reservations
"""

DESCRIBE_PAYMENTS_SQL = """
  SELECT 'pmt_amt' AS measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
         quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
  FROM (SELECT CAST(pmt_amt AS DOUBLE) AS v FROM reservations)
  UNION ALL
  SELECT 'tik_amt', count(v), avg(v), stddev_samp(v), min(v), quantile_cont(v, 0.25), quantile_cont(v, 0.5),
         quantile_cont(v, 0.75), max(v)
  FROM (SELECT CAST(tik_amt AS DOUBLE) AS v FROM tickets)
"""

TICKET_AMOUNT_HISTOGRAM_SQL = """
  WITH s AS (SELECT min(tik_amt)::DOUBLE AS lo, max(tik_amt)::DOUBLE AS hi FROM tickets),
  b AS (SELECT range AS bin FROM range(10)),
  e AS (SELECT bin, lo + bin * (hi - lo) / 10 AS lower, lo + (bin + 1) * (hi - lo) / 10 AS upper, lo, hi FROM b, s)
  SELECT CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper,
         (SELECT count(*) FROM tickets t WHERE t.tik_amt IS NOT NULL AND (
            (e.hi = e.lo AND e.bin = 0) OR
            (e.hi > e.lo AND t.tik_amt >= e.lower AND (t.tik_amt < e.upper OR (e.bin = 9 AND t.tik_amt = e.hi))))) AS count
  FROM e
"""

TICKET_VALUE_COUNTS_SQL = """
  SELECT airline, stops, count(*) AS tickets FROM tickets GROUP BY airline, stops
  ORDER BY tickets DESC, airline NULLS FIRST, stops NULLS FIRST
"""


def reservation_stay_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Per lodging chain: stays, mean and longest stay in nights, and mean payment per night."""
    res = stores(spark, folder)["reservations"]
    nights = F.datediff("dep_date", "arr_date")
    return res.groupBy("prp_ch").agg(
        F.count(F.lit(1)).alias("stays"), F.avg(nights).alias("mean_nights"), F.max(nights).alias("max_nights"),
        (F.sum("pmt_amt") / F.sum(nights)).cast("double").alias("payment_per_night"))


RESERVATION_STAY_LENGTHS_SQL = """
  SELECT prp_ch, count(*) AS stays, avg(dep_date - arr_date) AS mean_nights, max(dep_date - arr_date) AS max_nights,
         CAST(sum(pmt_amt) / sum(dep_date - arr_date) AS DOUBLE) AS payment_per_night
  FROM reservations GROUP BY prp_ch
"""

SHOPPER_TRIPS_SQL = """
  WITH b AS (SELECT cust_id, least(arr_date, dep_date) AS f, greatest(arr_date, dep_date) AS l, 1 AS stay, pmt_amt FROM reservations
             UNION ALL SELECT cust_id, least(arr_date, dep_date), greatest(arr_date, dep_date), 0, 0 FROM tickets),
  m AS (SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY f, l, stay, pmt_amt) AS n,
               max(l) OVER (PARTITION BY cust_id ORDER BY f, l, stay, pmt_amt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM b),
  t AS (SELECT *, sum(CASE WHEN f <= reached THEN 0 ELSE 1 END) OVER (PARTITION BY cust_id ORDER BY n) AS trip FROM m)
  SELECT cust_id, min(f) AS start_date, max(l) AS end_date, CAST(sum(stay) AS BIGINT) AS stays,
         CAST(count(*) - sum(stay) AS BIGINT) AS flights, sum(pmt_amt) AS pmt_amt FROM t GROUP BY cust_id, trip
"""
