"""From raw documents to packed training sequences, in five stages.

Each stage gets the documents that the one before it kept and returns a DataFrame; all but the last
return the columns of documents. ``run`` writes each stage's result to the shared checkpoint folder and
reads it again, so a stage can be rerun alone and a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.line_repeats import remove_repeated_lines
from strata.llm.near_duplicates import near_duplicates
from strata.llm.packing import document_pieces, pack_pieces
from strata.llm.quality_rules import judge_documents, measure_rules
from strata.llm.repeated_passages import remove_repeated_passages
from strata.llm.storage import stored
from strata.llm.tokens import tokenizer_file


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and ``n_chars`` counted anew."""
    return changed.select(*[F.char_length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns])


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from hosts whose documents mostly do."""
    return judge_documents(measure_rules(docs)).where("kept").select(*docs.columns)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus. No document goes."""
    return _like(docs, remove_repeated_lines(docs))


def near(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus. No document goes."""
    return _like(docs, remove_repeated_passages(docs))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each piece of each document a place in a training sequence."""
    return pack_pieces(document_pieces(docs, tokenizer_file()))


STAGES = [("quality", quality), ("lines", lines), ("near duplicates", near), ("passages", passages), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
