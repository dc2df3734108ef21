"""Hand-made cases for the operators: nulls, ties, repeated keys and empty input."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.functions import scalar as S
from strata.operators import constraints as C
from strata.operators import documents as D
from strata.operators import graph as G
from strata.operators import keypoints as H
from strata.operators import tables as M
from strata.operators.joins import pair_totals
from strata.operators.ordering import assign_ids, exact_quantiles, running_sums
from strata.operators.relational import scalar_lookup


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()] if cols else [tuple(r) for r in df.collect()]


# ---- scalar functions -------------------------------------------------------------

def test_dirty_numbers_and_fences(spark):
    df = spark.createDataFrame([("1,234",), ("<10",), ("7",)], "t string")
    assert [r[0] for r in df.select(S.parse_dirty_int("t")).collect()] == [1234, 10, 7]
    fenced = spark.createDataFrame([("```json\n{\"a\": 1}\n```  ",)], "r string")
    assert fenced.select(S.strip_code_fences("r")).first()[0] == '{"a": 1}'


def test_parse_utc_mixed_offsets(spark):
    df = spark.createDataFrame([("2012-01-20 12:42:49-07:00",), ("2012-01-20 12:42:49+05:30",),
                                ("2012-01-20T12:42:49Z",), ("",), (None,), ("2012-13-40 99:99:99+00:00",)], "t string")
    got = [r[0] for r in df.select(S.parse_utc("t")).collect()]
    assert got[0] == dt.datetime(2012, 1, 20, 19, 42, 49)
    assert got[1] == dt.datetime(2012, 1, 20, 7, 12, 49)
    assert got[2:] == [None, None, None, None]


def test_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (1, 3), (0, 5)], "m int, t int")
    assert [r[0] for r in df.select(S.percent_rounded("m", "t")).collect()] == [12, 38, 33, 0]


def test_whole_word_boundaries(spark):
    # Made-up texts for the boundary rules: accented letters, digits and underscores are word characters.
    texts = ["you idiot!", "éidiot", "idiot_x", "idiot2", "(idiot)", "IDIOT", "x idiotic"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    cs = [r[0] for r in df.select(F.col("t").rlike(S.word_boundary_pattern(["idiot"]))).collect()]
    ci = [r[0] for r in df.select(F.col("t").rlike(S.word_boundary_pattern(["idiot"], True))).collect()]
    assert cs == [True, False, False, False, True, False, False]
    assert ci == [True, False, False, False, True, True, False]


def test_json_value_and_query(spark):
    df = spark.createDataFrame([('{"a": {"b": 1}, "c": "x"}',), ("not json",), (None,)], "j string")
    got = df.select(S.json_value("j", "$.c"), S.json_value("j", "$.a"), S.json_query("j", "$.a")).collect()
    assert tuple(got[0]) == ("x", None, '{"b":1}')
    assert tuple(got[1]) == (None, None, None)


# ---- global order -------------------------------------------------------------------

@pytest.mark.parametrize("parts", [1, 3, 8])
def test_assign_ids_dense_whatever_the_partitioning(spark, parts):
    random.seed(parts)
    data = [(random.randint(0, 20), i) for i in range(500)]
    df = spark.createDataFrame(data, "k int, i int").repartition(parts)
    got = assign_ids(df, ["k", "i"], start=1, name="seq").toPandas().sort_values("seq")
    assert got["seq"].tolist() == list(range(1, 501))
    want = sorted(data)
    assert list(zip(got["k"], got["i"])) == want


def test_running_sums_match_cumsum(spark):
    random.seed(3)
    data = [(float(i), random.randint(0, 3)) for i in range(300)]
    df = spark.createDataFrame(data, "t double, v int")
    out, totals = running_sums(df, [F.col("t").desc()], {"cum": "v"})
    got = out.toPandas().sort_values("t", ascending=False)
    assert got["cum"].tolist() == pd.Series([v for _, v in sorted(data, reverse=True)]).cumsum().tolist()
    assert totals["v"] == sum(v for _, v in data)


# ---- fan-out joins --------------------------------------------------------------------

def test_quantiles_of_tied_values(spark):
    values = [3.0] * 40 + [1.0, 2.0, 2.0, 9.5, -4.0, 7.0]
    qs = [0.0, 0.02, 0.25, 0.5, 0.9, 0.97, 1.0]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    assert exact_quantiles(df, "x", qs) == pytest.approx(list(np.quantile(values, qs)))
    assert exact_quantiles(df.where("x IS NULL"), "x", [0.5]) == [None]


def test_scalar_lookup_fails_only_on_asked_keys(spark):
    left = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    other = spark.createDataFrame([(1, "a"), (3, "b"), (3, "c")], "k int, v string")
    assert sorted(map(tuple, scalar_lookup(left, other, "k", "v").collect()), key=str) == [(1, "a"), (1, "a"), (2, None)]
    with pytest.raises(Exception, match="more than one row"):
        scalar_lookup(spark.createDataFrame([(3,)], "k int"), other, "k", "v").collect()


def test_pair_totals_equals_brute_force(spark):
    random.seed(7)
    left = [(random.randint(1, 4), random.randint(1, 5), random.randint(1, 5), float(random.randint(1, 9)))
            for _ in range(60)] + [(1, None, 3, 2.0)]
    right = [(random.randint(1, 4), random.randint(1, 5), random.randint(1, 5), random.randint(1, 9))
             for _ in range(60)] + [(1, 3, None, 4)]
    ldf = spark.createDataFrame(left, "k int, a int, b int, v double")
    rdf = spark.createDataFrame(right, "k int, a int, b int, w int")
    got = pair_totals(ldf, rdf, "k", any_of=[[("a", "b")], [("b", "a")]], left_value="v", right_value="w")
    want = {}
    for lk, la, lb, lv in left:
        for rk, ra, rb, rw in right:
            if lk == rk and ((la is not None and la == rb) or (lb is not None and lb == ra)):
                p, s1, s2 = want.get(lk, (0, 0.0, 0))
                want[lk] = (p + 1, s1 + lv, s2 + rw)
    assert {r["k"]: (r["pairs"], r["left_sum"], r["right_sum"]) for r in got.collect()} == want


# ---- table mutation ---------------------------------------------------------------------

def test_write_backs(spark):
    target = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, v string")
    src = spark.createDataFrame([(1, "A"), (2, "B")], "id int, v string")
    assert sorted(rows(M.update_from(target, src, ["id"], {"v": "v"}))) == [(1, "A"), (2, "B"), (3, "c")]
    assert sorted(rows(M.overwrite_from(target, src, ["id"], {"v": "v"}))) == [(1, "A"), (2, "B"), (3, None)]
    assert sorted(rows(M.fill_missing_from(target, src, ["id"], {"v": "v"}))) == [(1, "a"), (2, "B"), (3, "c")]
    dup = spark.createDataFrame([(1, "x"), (1, "y")], "id int, v string")
    with pytest.raises(Exception):
        M.update_from(target, dup, ["id"], {"v": "v"}).collect()


def test_delete_keeps_null_predicates(spark):
    df = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "id int, a string")
    assert sorted(r[0] for r in M.delete_where(df, F.col("a") == "x").collect()) == [2, 3]


def test_latest_per_key_ignores_arrival_order(spark):
    df = spark.createDataFrame([(1, 5, "late"), (1, 9, "new"), (1, 9, "new"), (2, 1, "only")], "k int, t int, v string")
    assert sorted(rows(M.latest_per_key(df, ["k"], ["t"]))) == [(1, 9, "new"), (2, 1, "only")]


def test_check_columns_and_unique(spark):
    df = spark.createDataFrame([(1, "abc"), (1, None), (None, "toolongvalue")], "id int, s string")
    report = {(r[0], r[1]): r[2] for r in C.check_columns(df, ["id", "s"], {"s": 5}).collect()}
    assert report == {("id", "not_null"): 1, ("s", "not_null"): 1, ("s", "max_length"): 1}
    assert [tuple(r) for r in C.check_unique(df, "id").collect()] == [(1, 2)]


# ---- documents ------------------------------------------------------------------------------

def test_paths_out_of_range_never_match(spark):
    df = spark.createDataFrame([("a", ["x"]), ("b", None), ("c", ["p", "q", "r", "MD1"])], "_id string, sections array<string>")
    assert [r[0] for r in df.where(D.path("sections.3") == "MD1").collect()] == ["c"]
    pushed = D.push_value(df, F.col("_id") == "b", "sections", "DP1")
    assert {r[0]: r[1] for r in pushed.collect()}["b"] == ["DP1"]


def test_nest_then_explode_restores_rows(spark):
    parent = spark.createDataFrame([(1,), (2,), (3,)], "pk int")
    child = spark.createDataFrame([(10, 1, "a"), (11, 1, "b"), (12, 2, "c"), (13, 9, "orphan")], "ck int, fk int, v string")
    nested = D.nest_children(parent, child, "pk", "fk", "kids", ["ck", "v"], "ck")
    got = {r["pk"]: [tuple(k) for k in r["kids"]] for r in nested.collect()}
    assert got == {1: [(10, "a"), (11, "b")], 2: [(12, "c")], 3: []}
    flat = nested.select("pk", F.explode("kids").alias("k")).select("pk", "k.ck", "k.v")
    assert sorted(rows(flat)) == [(1, 10, "a"), (1, 11, "b"), (2, 12, "c")]


# ---- graphs -------------------------------------------------------------------------------------

def _graph(spark):
    v = spark.createDataFrame([(1, ["Recipe"], {"name": "r1"}), (2, ["Recipe"], {"name": "r2"}),
                               (3, ["Ingredient"], {"name": "salt"}), (4, ["Ingredient"], {"name": "salt"}),
                               (5, ["Ingredient", "Spice"], {"name": "pepper"})],
                              "id bigint, labels array<string>, props map<string,string>")
    e = spark.createDataFrame([(10, 1, 3, "HAS", {}), (11, 1, 3, "HAS", {}), (12, 1, 5, "HAS", {}), (13, 2, 4, "HAS", {})],
                              "id bigint, src bigint, dst bigint, type string, props map<string,string>")
    return G.Graph(v, e)


def test_match_binds_distinct_edges(spark):
    g = _graph(spark)
    m = G.match(g, {"r": G.Node("Recipe"), "a": G.Node(props={"name": "salt"}), "b": G.Node(props={"name": "salt"})},
                [G.Hop("r", "HAS", "a", "e1"), G.Hop("r", "HAS", "b", "e2")])
    # Two parallel salt edges of r1 give two ordered bindings; one edge alone cannot bind twice.
    assert sorted(rows(m, "r_id", "e1_id", "e2_id")) == [(1, 10, 11), (1, 11, 10)]


def test_detach_delete_leaves_no_dangling_edge(spark):
    g = _graph(spark)
    after = G.detach_delete(g, spark.createDataFrame([(1,)], "id bigint"))
    ids = {r[0] for r in after.vertices.collect()}
    assert all(r["src"] in ids and r["dst"] in ids for r in after.edges.collect())
    assert sorted(r[0] for r in after.edges.collect()) == [13]


def test_label_counts_sort_labels(spark):
    got = rows(G.label_counts(_graph(spark)))
    assert got[0] == (["Recipe"], 2) or got[0] == (["Ingredient"], 2)
    assert (["Ingredient", "Spice"], 1) in got


def test_retype_collapses_parallel_edges(spark):
    g = G.retype_edges(_graph(spark), "HAS", "CONTAINS")
    pairs = sorted((r["src"], r["dst"]) for r in g.edges.collect())
    assert pairs == [(1, 3), (1, 5), (2, 4)]


# ---- evaluation -----------------------------------------------------------------------------


# ---- features ---------------------------------------------------------------------------------


# ---- keypoints -------------------------------------------------------------------------------------

def test_keypoint_targets(spark):
    def pt(label, x, y):
        return {"value": {"x": x, "y": y, "keypointlabels": [label]}}

    doc = {"data": {"img": "up-hand.jpg"},
           "annotations": [{"result": [pt("L_wrist", 10.0, 20.0), pt("L_wrist", 11.0, 21.0),
                                       pt("L_palm", 1.0, 1.0), pt("L_thumb_tip", 30.0, 40.0)]}]}
    schema = ("data struct<img:string>, annotations array<struct<result:array<struct<value:struct<"
              "x:double,y:double,keypointlabels:array<string>>>>>>")
    df = spark.createDataFrame([doc], schema)
    points = H.flatten_keypoints(df)
    assert points.where(F.col("joint") == "palm").first()["index"] is None
    target = H.keypoint_targets(points).first()
    assert target["image"] == "hand.jpg"
    assert target["target"][0] == [11.0, 21.0, -1.0, -1.0]
    assert target["target"][4] == [30.0, 40.0, -1.0, -1.0]
    assert target["target"][1] == [-1.0, -1.0, -1.0, -1.0]
    loss = H.mean_squared_error(spark.createDataFrame([([[1.0, -1.0]], [[2.0, -1.0]])], "p array<array<double>>, t array<array<double>>"),
                                "p", "t", mask_missing=True).first()
    assert loss["cells"] == 1 and math.isclose(loss["mse"], 1.0)


def test_star_schema_build_is_repeatable(spark, data_dir):
    from strata.plans import show

    first = sorted(tuple(r) for r in show.show_star_schema_build(spark, data_dir).collect())
    second = sorted(tuple(r) for r in show.show_star_schema_build(spark, data_dir).collect())
    assert first == second and len(first) == len({r[1] for r in first})
