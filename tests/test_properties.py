"""Property tests: type-2 history against a plain fold, and dense numbering, on generated small inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators import tables as M
from strata.operators.ordering import assign_ids

COLUMNS = ["city_id", "district", "population", "load_time"]
TRACKED = ["district", "population"]

loads = st.lists(
    st.tuples(st.integers(1, 4), st.one_of(st.none(), st.sampled_from(["a", "b"])),
              st.one_of(st.none(), st.integers(1, 3)), st.integers(0, 6)),
    min_size=1, max_size=25)


def fold(rows):
    versions = {}
    for cid, district, pop, t in sorted({(r[0], r[3]): r for r in rows}.values(), key=lambda r: (r[0], r[3])):
        mine = versions.setdefault(cid, [])
        if not mine or (district is not None and mine[-1][1] is None) or (pop is not None and mine[-1][2] is None):
            mine.append((cid, district, pop, t))
    return versions


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=loads)
def test_history_equals_fold_and_is_idempotent(spark, rows):
    # Made-up loads: repeated (city, time) pairs carry identical rows, as the staging promise says.
    canon = {(r[0], r[3]): r for r in rows}
    data = [(c, d, p, dt.datetime(2024, 1, 1) + dt.timedelta(days=t)) for (c, d, p, t) in canon.values()]
    df = spark.createDataFrame(data + data[:2], "city_id long, district string, population long, load_time timestamp")
    hist = M.scd2_merge(None, df, "city_id", TRACKED, "load_time", COLUMNS)
    want = fold(list(canon.values()))
    got = {}
    for r in hist.collect():
        got.setdefault(r["city_id"], []).append((r["effective_time"] - dt.datetime(2024, 1, 1)).days)
    assert {k: sorted(v) for k, v in got.items()} == {k: [v[3] for v in vs] for k, vs in want.items()}
    assert all(sum(1 for r in hist.collect() if r["city_id"] == k and r["status_flag"]) == 1 for k in want)
    again = M.scd2_merge(hist, df, "city_id", TRACKED, "load_time", COLUMNS)
    key = lambda t: tuple((x is None, str(x)) for x in t)
    assert sorted(map(tuple, again.select(*hist.columns).collect()), key=key) == sorted(map(tuple, hist.collect()), key=key)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.integers(-5, 5), min_size=0, max_size=60), parts=st.integers(1, 6))
def test_dense_numbers_follow_the_order(spark, keys, parts):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k int, i int").repartition(parts)
    got = sorted((r["id"], r["k"], r["i"]) for r in assign_ids(df, ["k", "i"], start=1).collect())
    assert [g[0] for g in got] == list(range(1, len(keys) + 1))
    assert [(g[1], g[2]) for g in got] == sorted((k, i) for i, k in enumerate(keys))
