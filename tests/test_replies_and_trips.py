"""Reply parsing, model calls that fail for one row, trip questions on hand-made rows, rewritten stream tables."""

import datetime as dt
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.functions.scalar import json_query, json_value
from strata.operators import enrich as E
from strata.plans import travel
from strata.streaming import jobs


def test_replies_are_one_whole_object(spark):
    # Made-up replies: what follows the object, and city ids that are no whole number, don't count.
    cases = [('{"city_id": 5, "livability": {"a": 1}}', True, 5), ('{"city_id": 5} trailing', False, None), ('{"city_id": 12.7}', True, None),
             ('{"city_id": true}', True, None), ('{"city_id": "+7"}', True, None), ('{"city_id": "07"}', True, 7), ('[{"city_id": 5}]', False, None),
             ('{"city_id": 5},{"city_id": 6}', False, None), ('{"city_id": 5}],[{}', False, None), ("", False, None), (None, False, None)]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, reply string")
    got = {r.i: (r.parse_ok, r.city_id) for r in E.parse_replies(df).collect()}
    assert [got[i] for i in range(len(cases))] == [c[1:] for c in cases]
    df = spark.createDataFrame([('{"c":"x"} junk',), ('{"c":"x"}',)], "t string")
    assert [tuple(r) for r in df.select(json_value("t", "$.c"), json_query("t", "$.c")).collect()] == [(None, None), ("x", '"x"')]


def _model():
    class Model:
        def generate(self, prompts, options):
            if "bad" in prompts:
                raise ValueError("x" * 900)
            return [p.upper() for p in prompts]

    return Model()


def test_one_bad_prompt_fails_one_row(spark):
    df = spark.createDataFrame([(i, "bad" if i == 7 else f"p{i}") for i in range(40)], "id long, prompt string")
    out = E.generate_text(df, _model, keys=["id"], parallel_calls=2)
    assert out.select(F.spark_partition_id()).distinct().count() <= 2
    failed = [r for r in out.collect() if r.reply_status]
    assert [r.id for r in failed] == [7] and "x" * 900 in failed[0].reply_status


def _write(spark, data_dir, folder, table, rows):
    schema = spark.read.parquet(f"{data_dir}/{table}.parquet").schema
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{folder}/{table}.parquet")


def test_trips_of_hand_made_shoppers(spark, data_dir, tmp_path):
    day = lambda n: dt.date(2022, 3, n)
    _write(spark, data_dir, tmp_path, "shoppers", [{"cust_id": i, "email": f"{i}@x", "city": "Home"} for i in (1, 2, 3)])
    _write(spark, data_dir, tmp_path, "reservations", [
        {"res_id": 1, "cust_id": 1, "city": "Away", "arr_date": day(1), "dep_date": day(3), "pmt_amt": Decimal("10.50")},
        {"res_id": 2, "cust_id": 1, "city": "Away", "arr_date": day(8), "dep_date": day(9), "pmt_amt": Decimal("1.00")},
        {"res_id": 3, "cust_id": 2, "city": "Home", "arr_date": day(1), "dep_date": day(2), "pmt_amt": Decimal("7.00")}])
    ticket = lambda i, c, a, b, **more: {"tck_id": str(i), "cust_id": c, "dep_date": day(a), "arr_date": day(b), "tik_amt": 100 * i,
                                         "curr_code": "MNT", "stops": "non-stop", "airline": "Larkspur Air"} | more
    _write(spark, data_dir, tmp_path, "tickets", [ticket(1, 1, 1, 3), ticket(2, 1, 20, 21, stops="1 stop"), ticket(3, 2, 5, 5), ticket(4, 3, 4, 4, curr_code="EUR")])
    folder = str(tmp_path)
    # Shopper 1: two reservations elsewhere with two tickets in the currency; shopper 2 stays at home.
    assert [(r.cust_id, r.reservation_count) for r in travel.shoppers_other_city_currency(spark, folder).collect()] == [(1, 4)]
    assert [r.tck_id for r in travel.nonstop_tickets_in_range(spark, folder).collect()] == ["1", "4", "3"]
    # Only reservation 1 and ticket 1 share a day.
    assert [(r.cust_id, r.trip_amount) for r in travel.matched_trip_totals(spark, folder).collect()] == [(1, Decimal("110.50"))]


def test_a_rewritten_table_is_streamed_anew(spark, data_dir, tmp_path):
    source = pq.read_table(f"{data_dir}/city_loads.parquet")
    for most in (pc.quantile(source["city_id"], 0.5)[0].as_py(), pc.max(source["city_id"]).as_py()):
        part = source.filter(pc.less_equal(source["city_id"], most))
        pq.write_table(part, tmp_path / "city_loads.parquet")
        cities = pc.count_distinct(part["city_id"]).as_py()
        assert jobs.city_loads_stream_upsert(spark, str(tmp_path)).count() == cities
