"""Hand annotations: labelled keypoints placed on their images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.keypoints import flatten_keypoints, keypoints_to_pixels
from strata.sources.files import read_table


def keypoint_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Pixel position of each known joint, cut toward zero. Points without a position or an image size are left out."""
    points = flatten_keypoints(read_table(spark, folder, "hand_annotations"), ["task_id"], ["original_width", "original_height"])
    known = points.dropna(subset=["side", "index", "x", "y", "original_width", "original_height"])
    return keypoints_to_pixels(known, F.col("original_width"), F.col("original_height")).select(
        "task_id", "annotation", "point", "image", "side", "joint", F.col("index").alias("joint_index"), "px", "py")
