"""Readers, writers, JDBC, federation, synthetic rows and the generic enrichment job."""

import datetime as dt
import json
import tempfile

import pytest

from strata.operators import enrich as E
from strata.sources import files, synth


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_and_typed_load(spark):
    work = _tmp()
    df = spark.createDataFrame([(1, "a, b", None), (2, 'say "hi"', 3.5)], "id int, t string, v double")
    files.write_csv(df, f"{work}/out", ["v", "id", "t"])
    back = files.load_typed_csv(spark, f"{work}/out", "v double, id int, t string", required=["id"])
    assert sorted((tuple(r) for r in back.collect()), key=lambda r: r[1]) == [(None, 1, "a, b"), (3.5, 2, 'say "hi"')]
    bad = spark.createDataFrame([("x", "y", "z")], "a string, b string, c string")
    files.write_csv(bad, f"{work}/bad")
    with pytest.raises(Exception):
        files.load_typed_csv(spark, f"{work}/bad", "a int, b string, c string")


def test_folder_names_and_documents(spark):
    assert files.table_name_from_file("/x/snl_actor.csv") == "actor"
    assert files.table_name_from_file("seasons.csv") == "seasons"
    work = _tmp()
    df = spark.createDataFrame([("1", {"a": 1.0})], "_id string, m struct<a:double>")
    files.write_documents(df, f"{work}/docs")
    assert files.read_json_documents(spark, f"{work}/docs", "_id string, m struct<a:double>").first()["m"]["a"] == 1.0


def test_generated_rows_are_reproducible(spark):
    cols = lambda seed: {"d": synth.uniform_date(seed, "d", dt.date(2020, 1, 1), dt.date(2020, 12, 31)),
                         "n": synth.uniform_int(seed, "n", 1, 14), "p": synth.uniform_decimal(seed, "p", 50, 5000)}
    a = sorted(tuple(r) for r in synth.generate_table(spark, 200, cols(7)).collect())
    b = sorted(tuple(r) for r in synth.generate_table(spark, 200, cols(7), num_partitions=5).collect())
    c = sorted(tuple(r) for r in synth.generate_table(spark, 200, cols(8)).collect())
    assert a == b and a != c
    assert all(1 <= r[2] <= 14 and dt.date(2020, 1, 1) <= r[1] <= dt.date(2020, 12, 31) for r in a)


class EchoModel:
    """Made-up model for the test: echoes the row's id and rates by name length."""

    def generate(self, prompts, options):
        out = []
        for p in prompts:
            row = json.loads(p[p.index("{"):])
            out.append("```json\n" + json.dumps({"id": row["id"], "rating": {"score": len(row["name"] or "")}}) + "\n```")
        return out


def test_enrich_modes(spark):
    work = _tmp()
    target = spark.createDataFrame([(1, "ab", None, "db"), (2, "abcd", '{"score":9}', "db")],
                                   "id int, name string, rating string, data_source string")
    over = E.enrich(target, "id", "Rate:", ["id", "name"], {"rating": "json"}, EchoModel, f"{work}/r1")
    got = {r["id"]: (json.loads(r["rating"]), r["data_source"]) for r in over.collect()}
    assert got == {1: ({"score": 2}, "model"), 2: ({"score": 4}, "model")}
    fill = E.enrich(target, "id", "Rate:", ["id", "name"], {"rating": "json"}, EchoModel, f"{work}/r2", mode="fill")
    assert {r["id"]: json.loads(r["rating"]) for r in fill.collect()} == {1: {"score": 2}, 2: {"score": 9}}


def test_folder_in_one_scan(spark):
    work = _tmp()
    for name in ("snl_actor", "snl_host", "snl_skipme"):
        spark.createDataFrame([(1, name)], "id int, v string").coalesce(1).write.option("header", True).csv(
            f"{work}/{name}")
    import glob
    import shutil

    flat = _tmp()
    for name in ("snl_actor", "snl_host", "snl_skipme"):
        part = glob.glob(f"{work}/{name}/part-*.csv")[0]
        shutil.copy(part, f"{flat}/{name}.csv")
    df = files.load_folder_scan(spark, f"{flat}/*.csv", "id int, v string", skip=["skipme"])
    assert sorted((r["table_name"], r["v"]) for r in df.collect()) == [("actor", "snl_actor"), ("host", "snl_host")]


def test_a_folder_of_exports_is_one_typed_load(spark):
    df = spark.createDataFrame([("x_2020.csv", 1, "a"), ("x_2021.csv", 2, "b\nc"), ("x_2021.csv", 3, None)], "export string, id int, v string")
    work = _tmp()
    files.write_csv(df, f"{work}/all", by="export")
    got = files.load_typed_csv(spark, f"{work}/all", "id int, v string", ["id"], by_file="name")
    assert got.columns == ["name", "id", "v"]
    assert sorted(map(tuple, got.collect())) == [("2020", 1, "a"), ("2021", 2, "b\nc"), ("2021", 3, None)]
    with pytest.raises(Exception):
        files.load_typed_csv(spark, f"{work}/all", "id int, v string", ["id", "v"], by_file="name")
