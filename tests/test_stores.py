"""Tables that change batch by batch: history in buckets, records by id, catalog tables, nested documents, trips."""

import datetime as dt
import os

from pyspark.sql import functions as F

from strata.operators import documents as D
from strata.operators import graph as G
from strata.operators import tables as M
from strata.operators.history import HistoryStore
from strata.plans import repo, travel
from strata.session import new_location

DAY = lambda n: dt.datetime(2024, 1, n)
LOADS = "city_id long, a int, b int, load_time timestamp"


def _store(spark, root):
    return HistoryStore(spark, root, "city_id", ["a", "b"], "load_time", LOADS, buckets=5)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_batch_writes_its_buckets_and_late_loads_find_their_place(spark):
    root = new_location(spark, "history_test")
    # City 1's load of day 5 opens no version until the late one of day 3 comes.
    first = [(1, 1, None, DAY(1)), (1, 1, None, DAY(5)), *[(n, None, n, DAY(1)) for n in range(2, 30)]]
    late = [(1, None, 7, DAY(3))]
    store = _store(spark, root)
    assert store.merge(spark.createDataFrame(first, LOADS)) == 29
    before = dict(store.places)
    store = _store(spark, root)  # another run goes on where the last one ended
    assert store.places == before and len(before) == 5
    for _ in range(2):  # the second time changes nothing
        store.merge(spark.createDataFrame(late, LOADS))
        want = M.scd2_merge(None, spark.createDataFrame(first + late, LOADS), "city_id", ["a", "b"], "load_time", store.columns)
        assert _rows(store.read()) == _rows(want)
        assert sum(store.places[b] != p for b, p in before.items()) == 1
    assert [r.load_time for r in store.read().where("city_id = 1").orderBy("load_time").collect()] == [DAY(1), DAY(3), DAY(5)]
    assert store.merge(spark.createDataFrame([], LOADS)) == 0


def test_a_late_load_joins_a_merged_history(spark):
    merge = lambda h, rows: M.scd2_merge(h, spark.createDataFrame(rows, LOADS), "city_id", ["a", "b"], "load_time", ["city_id", "a", "b", "load_time"])
    history = merge(None, [(1, None, None, DAY(1)), (1, 1, 1, DAY(9)), (2, 1, None, DAY(1))])
    history = merge(history, [(1, 5, None, DAY(4))])
    got = [(r.city_id, r.a, r.effective_time, r.discontinue_time, r.status_flag) for r in history.orderBy("city_id", "effective_time").collect()]
    second = dt.timedelta(seconds=1)
    assert got == [(1, None, DAY(1), DAY(4) - second, False), (1, 5, DAY(4), DAY(9) - second, False), (1, 1, DAY(9), None, True), (2, 1, DAY(1), None, True)]


def test_events_written_one_collection_after_another(spark, data_dir):
    rows = repo.raw_events(spark, os.path.join(os.path.dirname(data_dir), "odd"))
    ids = rows.where(" AND ".join(f"{c} IS NOT NULL AND {c} != ''" for c in repo.EVENT_ID if c != "repo_id"))
    store = ids.limit(0)
    days = sorted(r[0] for r in ids.select("data_collection_date").distinct().collect())
    groups = [days[::3], days[1::3], days[2::3]]  # also collections that arrive late
    for group in [*groups, groups[-1]]:
        store = M.upsert_by_key(store, ids.where(F.col("data_collection_date").isin(group)), repo.EVENT_ID, repo.COLLECTED)
    whole = repo.repo_event_store(spark, os.path.join(os.path.dirname(data_dir), "odd"))
    assert _rows(store.select(*whole.columns)) == _rows(whole)


def test_changes_below_the_top_level(spark):
    docs = spark.createDataFrame([(1, ((1, "x"), "y"), [(1, 2), (3, 4)]), (2, None, None), (3, (None, "z"), []), (4, None, [None])],
                                 "id int, s struct<t:struct<a:int,b:string>,u:string>, l array<struct<p:int,q:int>>")
    out = D.set_fields(docs, F.col("id") != 3, {"s.t.a": F.lit(9), "l.0.q": F.lit(8), "new.deep": F.lit("n"), "s.more": F.lit(True)})
    got = {r.id: r for r in out.collect()}
    assert [tuple(got[1].s), tuple(got[2].s), tuple(got[4].s)] == [((9, "x"), "y", True), ((9, None), None, True), ((9, None), None, True)]
    assert tuple(got[3].s) == (None, "z", None) and (got[3].l, got[2].l, got[4].l) == ([], None, [(None, 8)])
    assert got[1].l == [(1, 8), (3, 4)] and got[1].new.deep == "n" and got[3].new is None
    lists = spark.createDataFrame([(1, ([1],)), (2, (None,)), (3, None), (None, None)], "id int, s struct<n:array<int>>")
    pushed = D.push_value(D.push_value(lists, F.col("id") > 0, "s.n", F.col("id")), F.col("id") == 1, "s.fresh", 5)
    assert [r.s and tuple(r.s) for r in pushed.orderBy(F.col("id").asc_nulls_last()).collect()] == [([1, 1], [5]), ([2], None), ([3], None), None]


def test_retyping_leaves_other_edges(spark):
    vertices = spark.createDataFrame([(i, [label], {}) for i, label in enumerate("ABC")], "id long, labels array<string>, props map<string,string>")
    edges = spark.createDataFrame([(1, 0, 1, "OLD", {}), (2, 2, 1, "OLD", {})], "id long, src long, dst long, type string, props map<string,string>")
    g = G.retype_edges(G.Graph(vertices, edges), "OLD", "NEW", src=G.Node("A"))
    assert sorted((r.src, r.type) for r in g.edges.collect()) == [(0, "NEW"), (2, "OLD")]


def test_bookings_chain_into_trips(spark):
    day = lambda n: dt.date(2024, 3, n)
    spans = [(1, 1, 3), (1, 5, 3), (1, 6, 7), (1, 9, 9), (1, 1, 1), (2, 2, 4)]  # the second one ends before it starts
    df = spark.createDataFrame([(k, day(a), day(b), 1) for k, a, b in spans], "k int, a date, b date, n int")
    assert _rows(travel.trips(df, "k", "a", "b", ["n"])) == [(1, day(1), day(5), 3), (1, day(6), day(7), 1), (1, day(9), day(9), 1), (2, day(2), day(4), 1)]
