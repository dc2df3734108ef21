"""Row and text helpers on a few rows with nulls, repeats and ties."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from strata.functions import scalar as S
from strata.operators import profile as A
from strata.operators import relational as R
from strata.operators import tables as M
from strata.plans import repo


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        [(1, "red cat", 0.5), (2, "Cat", 0.9), (3, "concat", None), (4, None, 0.1), (4, None, 0.1), (5, "", 0.7)],
        "id int, t string, v double").cache()


def ids(df):
    return [r["id"] for r in df.collect()]


def test_filters(rows):
    assert sorted(ids(R.filter_contains(rows, "t", "cat"))) == [1, 3]
    assert ids(R.filter_lexicon(rows, "t", ["cat"])) == [1]
    assert sorted(ids(R.filter_lexicon(rows, "t", ["cat"], case_insensitive=True))) == [1, 2]
    assert sorted(ids(R.drop_duplicate_rows(rows))) == [1, 2, 3, 4, 5]
    assert sorted(ids(R.drop_incomplete(rows, ["t"]))) == [1, 2, 3, 5]
    assert sorted(ids(R.drop_incomplete(rows, ["t", "v"], empty_text=True))) == [1, 2]


def test_scores_and_labels(rows):
    out = rows.dropDuplicates().orderBy("id").select(
        R.binarize("v", 0.5).alias("b"), R.map_labels("t", {"Cat": 7, "concat": 8}, default=-1).alias("m")).collect()
    assert [r["b"] for r in out] == [0, 1, None, 0, 1]  # a score on the threshold is 0
    assert [r["m"] for r in out] == [-1, 7, 8, -1, -1]


def test_joins_through_keys_and_bridges(spark, rows):
    keys = spark.createDataFrame([(1,), (1,), (4,), (None,)], "id int")
    assert sorted(ids(R.anti_join(rows, keys, "id"))) == [2, 3, 5]
    bridge = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (9, "a"), (2, "gone")], "left_id int, right_id string")
    names = spark.createDataFrame([("a", "A"), ("b", "B")], "code string, name string")
    joined = R.bridge_join(rows, bridge, names, ("id", "left_id"), ("right_id", "code"))
    assert sorted((r["id"], r["name"]) for r in joined.collect()) == [(1, "A"), (1, "B"), (2, "A")]
    chained = R.join_chain(rows, [(bridge.withColumnRenamed("left_id", "id"), "id"), (names, F.col("right_id") == F.col("code"))])
    assert chained.count() == 3


def test_order_and_ends(rows):
    up, down = [F.asc_nulls_first("v"), F.asc("id")], [F.desc_nulls_last("v"), F.desc("id")]
    assert ids(R.head_tail(rows, up, 2)) == [3, 4]
    assert ids(R.head_tail(rows, up, 2, reverse=down)) == [5, 2]


def test_text_and_time(spark):
    row = spark.createDataFrame([("ab/c-d", dt.datetime(2020, 12, 31, 23, 5))], "t string, at timestamp_ntz").select(
        S.text_prefix("t", 2), S.text_after("t", "/"), S.text_after("t", "?"), S.strip_prefix("t", "ab"), S.strip_prefix("t", "b"),
        S.safe_key("t"), *S.date_parts("at").values(), S.shift_time("at", 1, "hour")).first()
    assert tuple(row) == ("ab", "c-d", "ab/c-d", "/c-d", "ab/c-d", "ab_c-d", 2020, 12, 23, dt.datetime(2021, 1, 1, 0, 5))


def test_casts_fail_or_give_null(spark):
    df = spark.createDataFrame([("7",), ("x",)], "n string")
    assert [r["n"] for r in S.cast_columns(df, {"n": "int"}, strict=False).collect()] == [7, None]
    with pytest.raises(Exception):
        S.cast_columns(df, {"n": "int"}).collect()


def test_assignment_and_upsert(spark, rows):
    changed = M.update_where(rows.dropDuplicates(), F.col("v") > 0.6, {"t": F.lit("high")}).orderBy("id").collect()
    assert [r["t"] for r in changed] == ["red cat", "high", "concat", None, "high"]
    old = spark.createDataFrame([(1, 1, "a"), (2, 5, "b")], "k int, at int, v string")
    new = spark.createDataFrame([(1, 2, None), (2, 4, "late"), (3, 1, "c")], "k int, at int, v string")
    assert sorted((r["k"], r["v"]) for r in M.upsert_by_key(old, new, ["k"], ["at"]).collect()) == [(1, None), (2, "b"), (3, "c")]


def test_offending_rows_come_whole(spark):
    from strata.plans import travel

    # Made-up stores: one shopper without a first name, and a ticket of nobody.
    store = lambda name, *cells: spark.createDataFrame(list(cells), "map<string,string>").select(
        *[F.col("value")[c.split()[0]].cast(c.split()[1]).alias(c.split()[0]) for c in travel.SCHEMAS[name].split(", ")])
    full = lambda name, **own: {c.split()[0]: "1" for c in travel.SCHEMAS[name].split(", ")
                                if c.split()[1] in ("string", "bigint") or c.split()[1].startswith("decimal")} | own
    times = {"dep_date": "2020-01-01", "arr_date": "2020-01-02", "dep_time": "2020-01-01 00:00:00", "arr_time": "2020-01-02 00:00:00"}
    t = {"shoppers": store("shoppers", full("shoppers", first_name=None)),
         "reservations": store("reservations", full("reservations", arr_date="2020-01-01", dep_date="2020-01-02")),
         "tickets": store("tickets", full("tickets", cust_id="9", **times))}
    found = {(r["table_name"], r["column_name"], r["rule"]): json.loads(r["row"]) for r in travel.offending_rows(t).collect()}
    assert set(found) == {("shoppers", "first_name", "not_null"), ("tickets", "cust_id", "foreign_key")}
    assert found["shoppers", "first_name", "not_null"]["first_name"] is None
    assert found["tickets", "cust_id", "foreign_key"]["cust_id"] == 9 and "airline" in found["tickets", "cust_id", "foreign_key"]


def test_a_lexicon_of_any_size(spark):
    texts = ["the New York times", "New  York", "NewYork", "C++ and more", "say a.b now", "say axb now", "naïve", "na", "", None, "x\\Ey z", "w77777", "w77777_"]
    terms = ["New York", "C++", "a.b", "na", "x\\Ey", "--", None, "", *[f"w{i}" for i in range(100_000)]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, texts[0])], "id int, t string")
    got = R.filter_terms(df, "t", spark.createDataFrame([(t,) for t in terms], "term string"))
    assert got.columns == ["id", "t"] and sorted(ids(got)) == [0, 0, 3, 4, 7, 10, 11]
    few = [t for t in terms[:5]] + ["w77777"]
    assert sorted(ids(R.filter_lexicon(df, "t", few))) == sorted(ids(got))


def comparing_starts_after_dealing(df, capsys):
    """Whether no step below the first shuffle groups rows, so that reading a large file keeps none of them."""
    capsys.readouterr()
    df.explain()
    steps = capsys.readouterr().out.splitlines()
    return not any("Aggregate" in s for s in steps[max(i for i, s in enumerate(steps) if "Exchange" in s):])


def test_repeats_are_counted_after_dealing_rows_by_value(rows, capsys):
    counted = R.count_duplicates(rows, by=["t"])
    assert {r["t"]: (r["rows"], r["duplicates"]) for r in counted.collect()}[None] == (2, 1)
    whole = rows.select("id", "t")
    assert comparing_starts_after_dealing(R.count_duplicates(whole), capsys)


@pytest.mark.parametrize("job", [
    repo.repo_contributors_approx,
    repo.busiest_repo_span,
    repo.repo_activity_by_hour,
    repo.repo_activity_by_month,
    repo.repo_activity_by_year,
])
def test_activity_jobs_drop_repeats_after_dealing_rows_by_value(spark, data_dir, capsys, job):
    assert comparing_starts_after_dealing(job(spark, data_dir), capsys)


def test_repeats_are_dropped_after_dealing_rows_by_value(rows, capsys):
    assert comparing_starts_after_dealing(R.drop_duplicate_rows(rows.select("id", "t")), capsys)
