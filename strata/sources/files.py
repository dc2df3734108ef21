"""File readers and writers: Parquet tables, CSV exports, JSON documents."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.session import new_location


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, sep: str = ",", multiline: bool = False) -> DataFrame:
    """Header CSV with inferred types (an exploratory read; jobs should declare a schema)."""
    return (spark.read.option("header", True).option("inferSchema", True).option("sep", sep)
            .option("escape", '"').option("multiLine", multiline).csv(path))


def load_typed_csv(spark: SparkSession, path: str, schema: StructType | str, required: list[str] | None = None,
                   by_file: str | None = None) -> DataFrame:
    """CSV with a declared schema: a row that does not fit the types fails the load.

    ``path`` may be a folder of exports, each a file or a folder named like one. All are read in one scan.
    ``by_file`` names a first column that tells each row's export (see :func:`table_name_from_file`); the copy is
    partitioned by it.

    The rows are written to the shared checkpoint folder and read from there: a CSV scan checks
    only the columns it is asked for, so a faulty row would else pass until someone reads its column.

    File sources make every field nullable, so required fields are checked
    afterwards: a NULL in one of them fails the job as well. An empty cell is NULL and a quoted
    empty one is empty text.
    """
    null = uuid.uuid4().hex  # stands for an empty cell while parsing, so no text in the file can equal it
    df = (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
          .option("escape", '"').option("multiLine", True).option("lineSep", "\n").option("nullValue", null)
          .option("recursiveFileLookup", bool(by_file)).csv(path))
    if required:
        bad = F.lit(False)
        for c in required:
            bad = bad | F.col(c).isNull()
        df = df.withColumn("_bad", bad).where(
            F.when(F.col("_bad"), F.raise_error(F.lit(f"NULL in a required column of {path}"))).otherwise(F.lit(True))
        ).drop("_bad")
    target = new_location(spark, "typed_csv")
    if by_file is None:
        df.write.parquet(target)
        return spark.read.schema(df.schema).parquet(target)
    names = df.columns
    export = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)\.csv(?:/[^/]*)?$", 1)
    df.withColumn(by_file, F.regexp_extract(export, r"([^_]*)$", 1)).write.partitionBy(by_file).parquet(target)
    kinds = [f.simpleString().replace(":", " ", 1) for f in df.schema]
    return spark.read.schema(f"{', '.join(kinds)}, `{by_file}` string").parquet(target).select(by_file, *names)


def table_name_from_file(file_name: str) -> str:
    """Text between the last '_' and the last '.': 'snl_actor.csv' -> 'actor'."""
    stem = file_name.rsplit("/", 1)[-1]
    stem = stem[: stem.rfind(".")] if "." in stem else stem
    return stem[stem.rfind("_") + 1:] if "_" in stem else stem


def read_json_documents(spark: SparkSession, path: str, schema: StructType | str | None = None,
                        array_file: bool = False) -> DataFrame:
    """Nested JSON documents as rows; ``array_file`` for a file holding one top-level array."""
    reader = spark.read.option("multiLine", array_file)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None, mode: str = "overwrite", by: str | None = None) -> str:
    """Export with a header and a fixed column order. Spaces around a text stay. ``by`` names a column whose
    values each get a folder of their own."""
    out = df.select(*(columns or df.columns))
    out.write.partitionBy(*[by] if by else []).mode(mode).option("header", True).option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def write_documents(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Each row becomes one JSON document (one per line)."""
    df.write.mode(mode).option("ignoreNullFields", "true").json(path)
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path


def sanitize_name(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]", "_", name).lower()


def load_folder_scan(spark: SparkSession, pattern: str, schema: StructType | str, skip: list[str] | None = None,
                     fmt: str = "csv") -> DataFrame:
    """Files sharing one schema read in a single scan, each row tagged with its table name.

    The name comes from the file name (text between the last '_' and the last
    '.'), read from the hidden ``_metadata`` column, so listed names can be
    filtered without reading the files twice.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    df = reader.format(fmt).load(pattern)
    name = F.regexp_extract(F.col("_metadata.file_name"), r"([^_/]+)\.[^.]*$", 1)
    out = df.withColumn("table_name", name)
    if skip:
        out = out.where(~F.col("table_name").isin(skip))
    return out
