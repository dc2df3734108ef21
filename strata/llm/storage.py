"""Intermediate tables in the shared checkpoint folder, so that no later step recomputes them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import new_location


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder that all executors share, and read it back.
    ``compression`` names a Parquet codec other than the session's."""
    path = new_location(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
