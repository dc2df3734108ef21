"""Quality rules for documents and for the hosts they come from.

Each document is measured and judged alone. Failures are then counted per host. A host's failure
rate is shrunk towards the rate of all hosts with a beta prior fitted to the hosts themselves, so a
host with two bad pages isn't condemned, and documents of hosts that still stand out are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import WORD_BYTE, let, word_array
from strata.llm.storage import stored

RUN = 8  # words in the windows in which repetition is counted
HOST_LIMIT = 0.5  # shrunk failure rate above which a host's documents go


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of RUN words that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(pairs, lambda p: F.transform(
            F.filter(p, lambda x, i: (x["h"] == F.get(p, i - 1)["h"]) | (x["h"] == F.get(p, i + 1)["h"])),
            lambda x: x["i"]))
        steps = let(F.sort_array(repeated), lambda at: F.transform(
            at, lambda x, i: F.least(F.lit(RUN), F.coalesce(F.get(at, i + 1) - x, F.lit(RUN)))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def count(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - RUN + 1),
                              lambda i: F.xxhash64(F.slice(hashes, i, RUN)))
        unique = lambda w: F.size(F.array_distinct(w)) == F.size(w)
        return F.when(F.size(hashes) < RUN, 0).otherwise(
            let(windows, lambda w: F.when(unique(w), 0).otherwise(covered(w))))

    return let(F.transform(words, lambda w: F.xxhash64(w)), count)


def measure_rules(docs: DataFrame) -> DataFrame:
    """``docs`` with each text's measures and ``base_failed``; see ``judge_documents``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_BYTE))
    measures = let(word_array(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))
    return docs.withColumn("_measures", measures).withColumns({
        "n_words": F.col("_measures.n_words"),
        "word_chars": F.col("_measures.word_chars"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col("_measures.n_repeat_words"),
        "base_failed": (F.col("_measures.n_words") < 20)
                       | (100 * F.col("_measures.n_repeat_words") > 30 * F.col("_measures.n_words")),
    }).drop("_measures")


def host_failure_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Per host: documents, those that fail a rule, and the failure rate shrunk by the beta prior.

    The prior's mean is the mean rate of the hosts. Its weight in documents follows from how much the
    rates differ beyond what chance explains; if they don't, every host gets the mean rate.
    """
    hosts = measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("_host")).agg(
        F.count("*").alias("documents"), F.count_if("base_failed").alias("failures"))
    hosts = stored(hosts, "hosts")
    rate = F.col("failures") / F.col("documents")
    mean, spread, noise = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))).first()
    if mean is None:
        return hosts.withColumn("failure_rate", F.lit(0.0))
    chance = mean * (1 - mean)
    # Rates of one document each say nothing about differences between hosts.
    between = (spread - chance * noise) / (1 - noise) if noise < 1 else 0.0
    if between <= 0:
        return hosts.withColumn("failure_rate", F.lit(float(mean)))
    weight = max(chance / between - 1, 0.0)
    return hosts.withColumn("failure_rate", (F.col("failures") + mean * weight) / (F.col("documents") + weight))


def judge_documents(measured: DataFrame, host: str = "source") -> DataFrame:
    """Rows of ``measure_rules`` with ``kept``: false if the document fails a rule itself, or if the
    shrunk failure rate of its host is above HOST_LIMIT.

    Measures: ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier one) and ``n_repeat_words``. A document
    fails with under 20 words, or with more than 30 per cent of them repeated. A null or empty text has no
    words and fails. Without a host a document is judged alone. Repeated rows count each. Columns of
    the result's names are replaced; an empty table gives an empty table.
    """
    bad = host_failure_rates(measured, host).where(F.col("failure_rate") > HOST_LIMIT).select("_host")
    joined = measured.join(bad, measured[host] == bad["_host"], "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.col("_host").isNull()).drop("_host")
