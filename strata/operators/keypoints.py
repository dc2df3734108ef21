"""Hand-keypoint annotation tables: nested labelling-tool exports flattened to
points, dense training targets, pixel conversion and the training loss.

An export row is one image: ``data.img`` and ``annotations``, each holding
``result`` points with ``value.x``, ``value.y`` (percent of the image) and
``value.keypointlabels`` such as ``L_thumb_tip``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.scalar import text_after

# Joint name -> index in the 21-point hand model (wrist 0; per finger base,
# middle joint and tip). The labelling tool uses 16 of the 21 points.
JOINT_INDEX = {
    "wrist": 0,
    "thumb_base": 2, "thumb_mp": 3, "thumb_tip": 4,
    "index_base": 5, "index_mp": 7, "index_tip": 8,
    "middle_base": 9, "middle_mp": 11, "middle_tip": 12,
    "ring_base": 13, "ring_mp": 15, "ring_tip": 16,
    "pinkie_base": 17, "pinkie_mp": 19, "pinkie_tip": 20,
}
N_POINTS = 21
MISSING = -1.0


def flatten_keypoints(df: DataFrame, keep: list[str] | None = None, of_point: list[str] | None = None) -> DataFrame:
    """One row per labelled point: image, annotation, point position, side (L/R), joint, index, x, y.

    Unknown joint names get a NULL index instead of failing the job. ``keep`` names further columns of
    ``df``, ``of_point`` further fields of each point, such as the image's size.
    """
    joints = F.create_map(*[x for k, v in JOINT_INDEX.items() for x in (F.lit(k), F.lit(v))])
    keep, of_point = keep or [], of_point or []
    ann = df.select(*keep, text_after("data.img", "-").alias("image"),
                    F.posexplode_outer("annotations").alias("annotation", "a"))
    pts = ann.select(*keep, "image", "annotation", F.posexplode("a.result").alias("point", "r"))
    label = F.get(F.col("r.value.keypointlabels"), 0)
    return pts.select(
        *keep, "image", "annotation", "point", *[F.col(f"r.{f}").alias(f) for f in of_point],
        F.when(label.startswith("L_"), F.lit("L")).when(label.startswith("R_"), F.lit("R")).alias("side"),
        F.when(label.rlike("^[LR]_"), F.substring(label, 3, 1 << 30)).alias("joint"),
        F.element_at(joints, F.when(label.rlike("^[LR]_"), F.substring(label, 3, 1 << 30))).alias("index"),
        F.col("r.value.x").cast("double").alias("x"), F.col("r.value.y").cast("double").alias("y"))


def keypoint_targets(points: DataFrame) -> DataFrame:
    """One dense 21 x 4 target per annotation: [Lx, Ly, Rx, Ry] per joint, -1 where missing.

    When a joint of one side is labelled twice, the later point wins.
    """
    known = points.where(F.col("index").isNotNull() & F.col("side").isNotNull())
    latest = known.groupBy("image", "annotation", "side", "index").agg(
        F.max_by(F.struct("x", "y"), F.col("point")).alias("xy"))
    per_ann = latest.groupBy("image", "annotation").agg(F.map_from_entries(F.collect_list(F.struct(
        F.concat(F.col("side"), F.lit(":"), F.col("index").cast("string")), F.col("xy")))).alias("_pts"))

    def cell(side: str, i: Column, coord: str) -> Column:
        p = F.element_at(F.col("_pts"), F.concat(F.lit(side + ":"), i.cast("string")))
        return F.coalesce(p[coord], F.lit(MISSING))

    target = F.transform(F.sequence(F.lit(0), F.lit(N_POINTS - 1)), lambda i: F.array(
        cell("L", i, "x"), cell("L", i, "y"), cell("R", i, "x"), cell("R", i, "y")))
    return per_ann.select("image", "annotation", target.alias("target"))


def keypoints_to_pixels(points: DataFrame, width: int | Column, height: int | Column, scale: float = 100.0) -> DataFrame:
    """Percent (scale 100) or unit (scale 1) coordinates to truncated pixel positions."""
    return points.withColumns({"px": (F.col("x") * F.lit(width) / F.lit(scale)).cast("int"),
                               "py": (F.col("y") * F.lit(height) / F.lit(scale)).cast("int")})


def keypoint_error(pred: Column, truth: Column, mask_missing: bool = False) -> Column:
    """Per-row sum and count of squared errors over target cells (optionally skipping missing truth cells).

    Returns struct(sq, n); average ``sum(sq) / sum(n)`` over rows for the mean squared error.
    """
    p, t = F.flatten(pred), F.flatten(truth)
    pairs = F.zip_with(p, t, lambda a, b: F.struct(a.alias("p"), b.alias("t")))
    if mask_missing:
        pairs = F.filter(pairs, lambda z: z["t"] != F.lit(MISSING))
    sq = F.aggregate(pairs, F.lit(0.0), lambda acc, z: acc + (z["p"] - z["t"]) * (z["p"] - z["t"]))
    return F.struct(sq.alias("sq"), F.size(pairs).cast("long").alias("n"))


def mean_squared_error(df: DataFrame, pred: str, truth: str, mask_missing: bool = False) -> DataFrame:
    err = keypoint_error(F.col(pred), F.col(truth), mask_missing)
    return df.select(err.alias("e")).agg(
        F.sum("e.n").alias("cells"), (F.sum("e.sq") / F.sum("e.n")).alias("mse"))
