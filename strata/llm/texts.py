"""Texts compressed for a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def packed(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with the column's texts as zstd-compressed bytes; null stays null."""
    schema = T.StructType([T.StructField(f.name, T.BinaryType() if f.name == column else f.dataType) for f in docs.schema])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            data = [compress(v.as_buffer()) if v.is_valid else None for v in batch.column(column)]
            yield batch.set_column(batch.schema.get_field_index(column), column, pa.array(data, pa.binary()))

    return docs.mapInArrow(pack, schema)


def unpacked(batches: Iterator[pa.RecordBatch], column: str = "text", rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Batches of ``packed`` rows with their texts restored, a few hundred at a time."""
    expand = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            part = batch.slice(begin, rows)
            data = [expand(v.as_buffer()) if v.is_valid else None for v in part.column(column)]
            texts = pa.array(data, pa.binary()).cast(pa.string())
            yield part.set_column(part.schema.get_field_index(column), column, texts)
