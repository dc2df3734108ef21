"""Remove lines and runs of lines that occur earlier in the corpus: winnowing over line hashes.

Of every run of consecutive lines the smallest line hash is a fingerprint. Two copies of a run
choose the same fingerprint, so a run that repeats always shows as a fingerprint that occurs twice.
Only around those are runs compared as a whole; overlapping repeats extend to the longest match.
A line of several words is a run by itself. Shorter ones, such as a closing bracket or a "Yes.", recur
without being copies, so they go only with a neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import SPACES, WORD_BYTE, let
from strata.llm.storage import stored

RUN = 2
WORDS = 3  # of a line that counts without a neighbour


def _line_hashes(text: Column, words: int) -> Column:
    """Place and hash of each line that holds a word, and whether it holds ``words``. White space around a line
    doesn't count."""
    several = WORD_BYTE + f"+{SPACES}{WORD_BYTE}" * (words - 1)
    trimmed = lambda line: F.regexp_replace(line, f"^{SPACES}|{SPACES}$", "")
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(
        i.alias("at"), F.when(line.rlike(WORD_BYTE), F.xxhash64(trimmed(line))).alias("hash"), line.rlike(several).alias("alone")))
    return F.filter(lines, lambda x: x["hash"].isNotNull())


def _runs(lines: Column, run: int) -> Column:
    """Each run of lines: its start, its hash, the places of its lines, and its fingerprint, which is
    the smallest line hash and the first place that has it."""

    def describe(i: Column) -> Column:
        return let(F.slice(lines, i, run), lambda part: F.struct(
            i.alias("start"), F.xxhash64(F.transform(part, lambda x: x["hash"])).alias("hash"),
            F.transform(part, lambda x: x["at"]).alias("places"),
            F.array_min(F.transform(part, lambda x: F.struct(x["hash"].alias("hash"), x["at"].alias("at")))).alias("fingerprint")))

    return F.when(F.size(lines) >= run, F.transform(F.sequence(F.lit(1), F.size(lines) - run + 1), describe)).otherwise(F.array())


def _lines_alone(lines: Column) -> Column:
    """Runs of one line, for the lines of several words."""
    runs = F.transform(lines, lambda x, i: F.when(x["alone"], F.struct(
        (i + 1).alias("start"), F.xxhash64(F.array(x["hash"])).alias("hash"), F.array(x["at"]).alias("places"),
        F.struct(x["hash"].alias("hash"), x["at"].alias("at")).alias("fingerprint"))))
    return F.filter(runs, lambda x: x.isNotNull())


def repeated_lines(docs: DataFrame, run: int = RUN, words: int = WORDS) -> DataFrame:
    """(repeated_in, repeated_places): per document, the sorted places of lines that have ``words`` words or lie in a
    run of ``run`` lines, where that line or run also starts earlier, in a document with a smaller ``doc_id`` or
    earlier in the same one."""
    lines = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", _line_hashes(F.col("text"), words).alias("lines"))
    lines = stored(lines, "lines")
    every = F.concat(_runs(F.col("lines"), run), _lines_alone(F.col("lines"))) if run > 1 else _runs(F.col("lines"), run)
    runs = lines.select("doc_id", F.explode(every).alias("run")).select("doc_id", "run.*")
    chosen = runs.select("doc_id", "fingerprint").distinct()
    shared = chosen.groupBy("fingerprint.hash").agg(F.count("*").alias("n")).where("n > 1").select(F.col("hash").alias("shared"))
    matched = runs.join(shared, F.col("fingerprint.hash") == F.col("shared"), "left_semi")
    place = F.struct("doc_id", "start")
    first = matched.groupBy(F.col("hash").alias("first_hash")).agg(F.min(place).alias("first"))
    later = matched.join(first, F.col("hash") == F.col("first_hash")).where(place > F.col("first"))
    gone = later.select("doc_id", F.explode("places").alias("place"))
    return gone.groupBy(F.col("doc_id").alias("repeated_in")).agg(F.sort_array(F.collect_set("place")).alias("repeated_places"))


def remove_repeated_lines(docs: DataFrame, run: int = RUN, words: int = WORDS) -> DataFrame:
    """``docs`` without every line of ``words`` or more words, and every run of ``run`` or more lines, that also
    occurs earlier.

    The first occurrence, by ``doc_id`` and place, stays whole. Lines without a word are passed over:
    they neither break a run nor go. Adds ``n_lines`` (before) and ``n_removed_lines``; columns of
    these names are replaced. A null text stays null with 0 lines. A row without ``doc_id`` stays as it
    is. Rows that share a ``doc_id`` count as one document: the same run at the same place in them is no
    repeat, and lines go at the same places in all of them. An empty table gives an empty table.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed_lines")]
    gone = repeated_lines(docs, run, words)
    joined = docs.select(*names).join(gone, F.col("doc_id") == F.col("repeated_in"), "left")
    lines = F.split("text", "\n")

    def without(parts: Column) -> Column:
        """Whole stretches of lines between one removed place and the next."""
        edges = F.concat(F.array(F.lit(-1)), F.filter(F.col("repeated_places"), lambda p: p < F.size(parts)), F.array(F.size(parts)))
        return let(edges, lambda at: F.flatten(F.transform(F.sequence(F.lit(0), F.size(at) - 2), lambda k: F.slice(
            parts, F.get(at, k) + 2, F.get(at, k + 1) - F.get(at, k) - 1))))

    kept = F.when(F.col("repeated_places").isNull(), F.col("text")).otherwise(F.array_join(let(lines, without), "\n"))
    return joined.select(
        *[kept.alias(n) if n == "text" else F.col(n) for n in names],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.when(F.col("repeated_places").isNull(), 0).otherwise(F.size("repeated_places")).cast("long").alias("n_removed_lines"))
