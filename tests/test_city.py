"""City loads: current state, type-2 history checked against a plain-Python fold, write-backs vs SQL."""

import pandas as pd
import pytest

from oracle import assert_same
from strata.plans import city

TRACKED = ["district", "population", "livability"]


def brute_history(loads: pd.DataFrame) -> dict:
    """Versions per city from a row-by-row fold in load_time order."""
    out = {}
    rows = loads.drop_duplicates(["city_id", "load_time"]).sort_values(["city_id", "load_time"])
    for cid, grp in rows.groupby("city_id"):
        versions = []
        for _, r in grp.iterrows():
            if not versions:
                versions.append(r)
                continue
            cur = versions[-1]
            if any(pd.notna(r[c]) and pd.isna(cur[c]) for c in TRACKED):
                versions.append(r)
        out[cid] = [v["load_time"] for v in versions]
    return out


def test_history_matches_fold(spark, data_dir):
    loads = city.city_loads(spark, data_dir).toPandas()
    want = brute_history(loads)
    hist = city.city_history_scd2(spark, data_dir).toPandas()
    got = {cid: sorted(g["effective_time"].tolist()) for cid, g in hist.groupby("city_id")}
    assert got == want
    assert (hist.groupby("city_id")["status_flag"].sum() == 1).all()
    # Closing times: the next version's start minus one second.
    for _, g in hist.sort_values("effective_time").groupby("city_id"):
        starts = g["effective_time"].tolist()
        ends = g["discontinue_time"].tolist()
        for i in range(len(starts) - 1):
            assert ends[i] == starts[i + 1] - pd.Timedelta(seconds=1)
        assert pd.isna(ends[-1])


def test_history_rerun_changes_nothing(spark, data_dir):
    from strata.operators import tables as M

    loads = city.city_loads(spark, data_dir)
    once = M.scd2_merge(None, loads, "city_id", TRACKED, "load_time", city.CITY_COLUMNS)
    twice = M.scd2_merge(once, loads, "city_id", TRACKED, "load_time", city.CITY_COLUMNS)
    key = ["city_id", "effective_time"]
    a = once.toPandas().sort_values(key).reset_index(drop=True)
    b = twice.toPandas()[a.columns].sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_pending_matches_fold(spark, data_dir):
    loads = city.city_loads(spark, data_dir).toPandas()
    versions = brute_history(loads)
    opened = pd.Series([t.date() for ts in versions.values() for t in ts]).value_counts()
    got = city.pending_city_changes(spark, data_dir).toPandas()
    for _, r in got.iterrows():
        assert r["pending"] == opened.get(r["load_date"], 0)


@pytest.mark.parametrize("name", [
    "city_current_state", "city_load_duplicate_keys", "build_city_prompts", "parse_model_replies",
    "livability_overwrite", "livability_update_matched", "livability_fill_missing", "enrichment_coverage",
    "attach_country_dictionary",
])
def test_against_sql(spark, data_dir, duck, name):
    assert_same(getattr(city, name)(spark, data_dir), duck, getattr(city, name.upper() + "_SQL"))


def test_write_back_reports_duplicate_replies(spark, data_dir):
    from strata.operators import enrich as E

    parsed = E.parse_replies(city.model_replies(spark, data_dir))
    dups = city.duplicate_reply_cities(parsed).collect()
    usable = parsed.where("parse_ok AND city_id IS NOT NULL").groupBy("city_id").count()
    assert {r["city_id"] for r in dups} == {r["city_id"] for r in usable.where("count > 1").collect()}
