import numpy as np

from strata.plans import hands, heart
from strata.session import new_location
from strata.sources.files import load_typed_csv, write_csv


def test_pixels_are_cut_and_unknown_points_left_out(spark):
    # Made-up annotations: a full-width point, an unknown joint, a point without a size and one without a position.
    rows = [(7, ("x-a.jpg",), [([(1001, 500, (100.0, 33.333, ["R_wrist"])), (10, 10, (1.0, 1.0, ["L_palm"])),
                                 (None, 10, (1.0, 1.0, ["L_wrist"])), (10, 10, (None, 1.0, ["L_wrist"])),
                                 (10, 10, (59.99, 0.0, ["L_ring_tip"]))],)]), (8, ("b.jpg",), None)]
    point = "struct<original_width:int,original_height:int,value:struct<x:double,y:double,keypointlabels:array<string>>>"
    folder = new_location(spark, "hands_test")
    spark.createDataFrame(rows, f"task_id long, data struct<img:string>, annotations array<struct<result:array<{point}>>>") \
        .write.parquet(f"{folder}/hand_annotations.parquet")
    assert sorted(map(tuple, hands.keypoint_pixels(spark, folder).collect())) == [
        (7, 0, 0, "a.jpg", "R", "wrist", 0, 1001, 166), (7, 0, 4, "a.jpg", "L", "ring_tip", 16, 5, 0)]


def test_risk_weights_are_the_optimum_and_give_the_scores(spark, data_dir):
    people = heart.checks(spark, data_dir).toPandas()
    clean = people.dropna(subset=[*heart.MEASURES, "target"])
    low, high = clean[heart.MEASURES].min(), clean[heart.MEASURES].max()
    scale = lambda rows: ((rows[heart.MEASURES] - low) / (high - low)).to_numpy(float)
    weights = {r["feature"]: r["weight"] for r in heart.heart_feature_weights(spark, data_dir).collect()}
    w = np.array([weights[m] for m in heart.MEASURES])
    scores = {r["check_id"]: r for r in heart.heart_risk_scores(spark, data_dir).collect()}
    assert set(scores) == set(people.dropna(subset=heart.MEASURES)["check_id"])
    p = np.array([scores[i]["probability"] for i in clean["check_id"]])
    error = p - clean["target"].to_numpy(float)
    # At the optimum both gradients vanish: of the weights, with their penalty, and of the intercept.
    assert np.abs(scale(clean).T @ error + w).max() < 0.01 and abs(error.sum()) < 0.01
    assert all(r["predicted"] == (r["probability"] > 0.5) for r in scores.values())


def test_csv_keeps_odd_texts(spark):
    # Made-up cells that CSV files often damage.
    texts = ["", None, " a ", "a,b", 'say "hi"', "back\\slash", '\\"', "two\nlines", "cr\rlf\r\n", "007", "é漢", "#x", "\t", '"', "null", "\\"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, t string").coalesce(1)
    path = write_csv(rows, new_location(spark, "csv_test"))
    assert [r["t"] for r in load_typed_csv(spark, path, "id int, t string").orderBy("id").collect()] == texts
