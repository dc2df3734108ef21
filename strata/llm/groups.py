"""Groups of a sorted partition, one at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def map_sorted_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.RecordBatch | None],
                      schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each combination of integer ``keys``. Many small groups
    pass through one Python call stack, which costs far less than one Arrow stream for each."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.stack([batch.column(k).to_numpy() for k in keys], axis=1)
            cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), len(values)]
            for begin, end in zip(cuts, cuts[1:]):
                key = tuple(values[begin])
                if waiting and key != last:
                    yield function(pa.Table.from_batches(waiting))
                    waiting = []
                waiting.append(batch.slice(begin, end - begin))
                last = key
        if waiting:
            yield function(pa.Table.from_batches(waiting))

    dealt = df.repartition(parts, *keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(lambda batches: (b for b in run(batches) if b is not None), schema)
