"""Type-2 history that costs what a batch costs.

Keys are dealt to buckets. The store keeps all loads, and for each bucket the newest folder with its
versions. A batch adds its loads and writes only the buckets that it touches, each to a new folder, from
all their loads; so late loads land in their place. What a reader has open is never overwritten, and a new
state counts only once all its buckets are written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import tables as M

PLACES = "state int, bucket int, path string"


class HistoryStore:
    """The history under ``root``, which one job at a time may change.

    ``tracked`` names the columns whose filled gaps open a version (see :func:`fold_versions`), ``columns``
    those of a load. The number of ``buckets`` is fixed when the store begins: about one per 100 MB of loads.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, tracked: list[str], time_col: str, schema: str, buckets: int = 8):
        self.spark, self.root, self.schema = spark, root, schema
        self.key, self.tracked, self.time_col, self.buckets = key, tracked, time_col, buckets
        self.columns = [c.split()[0] for c in schema.split(", ")]
        self.history_schema = f"{schema}, effective_time timestamp, discontinue_time timestamp, status_flag boolean"
        try:
            states = spark.read.schema(PLACES).parquet(f"{root}/places").collect()  # a row for each bucket ever written
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            states = []
        self.places = {r.bucket: r.path for r in sorted(states)}
        self.state = max((r.state for r in states), default=-1)

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The versions of all keys, or of those in some buckets."""
        paths = [p for b, p in self.places.items() if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.history_schema)
        return self.spark.read.schema(self.history_schema).parquet(*paths)

    def merge(self, staged: DataFrame) -> int:
        """Apply a batch of loads, in any order and also again; returns how many keys had changes pending."""
        state = self.state + 1
        batch = f"{self.root}/loads/state={state}"
        dealt = staged.select(*self.columns, F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket"))
        dealt.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(batch)
        loads = self.spark.read.schema(f"{self.schema}, state int, bucket int").parquet(f"{self.root}/loads")
        touched = [r.bucket for r in loads.where(F.col("state") == state).select("bucket").distinct().collect()]
        if not touched:
            return 0
        rows = loads.where(F.col("bucket").isin(touched))
        pending = M.pending_changes(self.read(touched), rows.where(F.col("state") == state), self.key, self.tracked, self.time_col).count()
        versions = M.scd2_merge(None, rows, self.key, self.tracked, self.time_col, self.columns)
        path = f"{self.root}/versions/state={state}"
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        versions.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        new = {b: f"{path}/bucket={b}" for b in touched}
        rows = [(state, b, p) for b, p in new.items()]
        self.spark.createDataFrame(rows, PLACES).coalesce(1).write.mode("append").parquet(f"{self.root}/places")
        self.places |= new
        self.state = state
        return pending
