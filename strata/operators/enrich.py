"""Row enrichment with a caller-supplied model.

The model is any picklable factory returning a client with
``generate(prompts: list[str], options: dict) -> list[str]`` (text model) or
``score(texts: list[str]) -> list[float]`` (scorer). Calls run inside
``mapInPandas``: one client per task, batches of prompts per call, and the
caller's rate quota split evenly across the tasks that run at once. Errors are
returned as data, never raised. Answers go to an append-only store before
anything reads them, so neither a recomputed task nor a later run pays twice.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.scalar import json_object, parse_json, strip_code_fences
from strata.operators import tables as M
from strata.session import new_location


def build_prompts(df: DataFrame, instruction: str, fields: list[str], key: str, name: str = "prompt") -> DataFrame:
    """Instruction text immediately followed by the row's fields as compact JSON (NULLs kept)."""
    return df.select(key, F.concat(F.lit(instruction), json_object(*fields)).alias(name))


def _ship_by_value(factory: Callable[[], object]) -> None:
    """Pickle the caller's model module and this module by value, so executors need neither installed."""
    import sys

    from pyspark import cloudpickle

    for name in (getattr(factory, "__module__", "") or "", __name__):
        module = sys.modules.get(name)
        if module is not None and name not in ("__main__", "builtins"):
            cloudpickle.register_pickle_by_value(module)


class _Pacer:
    """Keeps one partition under its share of a per-minute quota."""

    def __init__(self, per_minute: float | None):
        self.interval = 60.0 / per_minute if per_minute else 0.0
        self.next_at = time.monotonic()

    def wait(self, calls: int = 1):
        if self.interval <= 0:
            return
        now = time.monotonic()
        if now < self.next_at:
            time.sleep(self.next_at - now)
        self.next_at = max(now, self.next_at) + self.interval * calls


def _call_each(call: Callable[[list], list], items: list, pacer: _Pacer) -> tuple[list, list[str]]:
    """Results of one call for all items, and '' for each. If the call fails, every item is tried alone, and
    only those that fail again have no result but the error's text."""
    pacer.wait(len(items))
    try:
        return list(call(items)), [""] * len(items)
    except Exception as exc:  # errors become data
        if len(items) == 1:
            return [None], [f"{type(exc).__name__}: {exc}"]
    results, errors = zip(*(_call_each(call, [item], pacer) for item in items))
    return [r[0] for r in results], [e[0] for e in errors]


def _called(src: DataFrame, item: str, factory: Callable[[], object], call: Callable[[object, list], list],
            result: tuple[str, str], error: str, per_minute: float | None, batch_size: int) -> DataFrame:
    """``src`` with the result of ``call(client, items)`` for each row, its error ('' if none) and the time."""
    _ship_by_value(factory)
    at_once = src.sparkSession.sparkContext.defaultParallelism
    share = per_minute / at_once if per_minute else None
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in src.schema),
                        " ".join(result), f"{error} string", "generated_at timestamp"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = factory()
        pacer = _Pacer(share)
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start:start + batch_size].copy()
                chunk[result[0]], chunk[error] = _call_each(lambda items: call(client, items), chunk[item].tolist(), pacer)
                chunk["generated_at"] = pd.Timestamp(dt.datetime.now(dt.timezone.utc))
                yield chunk

    return src.mapInPandas(run, schema)


def generate_text(df: DataFrame, model_factory: Callable[[], object], prompt: str = "prompt",
                  keys: list[str] | None = None, options: dict | None = None,
                  requests_per_minute: float | None = None, batch_size: int = 16,
                  parallel_calls: int | None = None, trial: int | None = None) -> DataFrame:
    """One reply per prompt: keys, prompt, reply, reply_status ('' on success), generated_at.

    ``options`` (temperature, output tokens, top-p, top-k, ...) are passed to
    the model unchanged. ``trial`` limits the call to the first rows by key,
    to try a prompt before paying for the whole table. ``parallel_calls``
    is how many partitions the prompts are dealt to (None: as they are). The
    quota is shared equally among the tasks that the session runs at once.
    """
    keys, options = keys or [], dict(options or {})
    src = df.select(*keys, prompt)
    if trial is not None:
        src = src.orderBy(*keys).limit(trial)
    if parallel_calls:
        src = src.repartition(parallel_calls)
    return _called(src, prompt, model_factory, lambda client, prompts: client.generate(prompts, options),
                   ("reply", "string"), "reply_status", requests_per_minute, batch_size)


# ---- stores of answers ---------------------------------------------------------

REPLIES = "digest string, prompt string, reply string, reply_status string, generated_at timestamp, run string"
SCORES = "digest string, score double, error string, generated_at timestamp"


def read_store(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything a store holds: one row per call. A store that was never written is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _fill_store(items: DataFrame, item: str, store: str, schema: str, error: str,
                call: Callable[[DataFrame], DataFrame], per_task: int) -> DataFrame:
    """Call the model for every different item without a successful answer in the store, and return for
    each item ever answered its newest success or, without one, its newest failure.

    Each task handles ``per_task`` items and its answers join the store as soon as it ends (the committer's
    version 2 moves them then, not at the end of the job). So a task that is lost repeats its own calls
    only, and a job that fails is continued by the next one.
    """
    spark = items.sparkSession
    answered = read_store(spark, store, schema).where(F.col(error) == "").select("digest").distinct()
    left = (items.where(F.col(item).isNotNull()).select(F.sha2(item, 256).alias("digest"), item)
            .dropDuplicates(["digest"]).join(answered, "digest", "left_anti"))
    path = new_location(spark, "unanswered")
    left.write.parquet(path)
    left = spark.read.parquet(path)
    if count := left.count():
        called = call(left.repartition(-(-count // per_task), "digest"))
        (called.select([c.split()[0] for c in schema.split(", ")]).write.mode("append")
         .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(store))
    rows = read_store(spark, store, schema).withColumn("_good", F.col(error) == "")
    return M.latest_per_key(rows, ["digest"], ["_good", "generated_at"]).drop("_good")


def answer_prompts(prompts: DataFrame, store: str, model_factory: Callable[[], object], options: dict | None = None,
                   requests_per_minute: float | None = None, run: str = "", batch_size: int = 16,
                   per_task: int = 256) -> DataFrame:
    """``prompts`` (a column prompt and any keys) with reply, reply_status ('' on success) and generated_at.

    Replies and errors are kept in ``store``, a folder for one model and one set of options. Prompts that have a
    successful reply there are not sent again, those that failed are. ``run`` is a label stored with each call.
    A null prompt is never sent; its reply is null and its status says so.
    """
    call = lambda left: generate_text(left, model_factory, "prompt", ["digest"], options, requests_per_minute,
                                      batch_size).withColumn("run", F.lit(run))
    answers = _fill_store(prompts, "prompt", store, REPLIES, "reply_status", call, per_task)
    out = prompts.withColumn("digest", F.sha2("prompt", 256)).join(answers.drop("prompt", "run"), "digest", "left").drop("digest")
    return out.withColumn("reply_status", F.coalesce("reply_status", F.lit("no prompt")))


def reply_fields(replies: DataFrame, fields: dict[str, str], reply: str = "reply") -> DataFrame:
    """``replies`` with parse_ok and one column per field of the reply's JSON object, by name and type.

    The type ``json`` keeps a fragment as JSON text. Code fences around the object are removed. A field that is
    missing, null or of another type is null. ``parse_ok`` is true only for exactly one object.
    """
    v = F.col("_parsed")
    parsed = replies.withColumn("_parsed", parse_json(F.regexp_replace(reply, r"^\s*```(?:json)?\s*|\s*```\s*$", "")))
    ok = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))

    def value(name: str, kind: str) -> Column:
        found = F.try_variant_get(v, F.lit(f"$.{name}"), "variant" if kind == "json" else kind)
        return F.when(ok, F.when(~F.is_variant_null(found), F.to_json(found)) if kind == "json" else found)

    return parsed.withColumns({"parse_ok": ok, **{n: value(n, k) for n, k in fields.items()}}).drop("_parsed")


def parse_replies(df: DataFrame, reply: str = "reply", key_path: str = "$.city_id",
                  value_path: str = "$.livability", key_name: str = "city_id",
                  value_name: str = "livability") -> DataFrame:
    """Clean replies and extract the echoed key (a whole number, given as number or digits) and a JSON fragment.

    ``parse_ok`` is true only when the cleaned text is exactly one JSON object.
    """
    cleaned = strip_code_fences(reply)
    v = parse_json(cleaned)
    ok = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    fragment = F.try_variant_get(v, F.lit(value_path), "variant")
    kind = F.schema_of_variant(fragment)
    text = (F.when(fragment.isNull() | F.is_variant_null(fragment), F.lit(None).cast("string"))
            .when(kind == "STRING", F.to_json(fragment))
            .otherwise(F.get_json_object(cleaned, value_path)))
    key = F.try_variant_get(v, F.lit(key_path), "variant")
    digits = F.try_variant_get(key, F.lit("$"), "string")
    whole = (F.schema_of_variant(key) == "BIGINT") | ((F.schema_of_variant(key) == "STRING") & digits.rlike("^[0-9]+$"))
    return df.withColumns({
        "cleaned": cleaned,
        "parse_ok": ok,
        key_name: F.when(ok & whole, digits.try_cast("bigint")),
        value_name: F.when(ok, text),
    })


def tag_provenance(df: DataFrame, cols: list[str], tag: str, column: str = "data_source",
                   only_from: str | None = None) -> DataFrame:
    """Rewrite the source tag where any enriched column is set (optionally only for one old tag)."""
    any_set = F.lit(False)
    for c in cols:
        any_set = any_set | F.col(c).isNotNull()
    if only_from is not None:
        any_set = any_set & (F.col(column) == F.lit(only_from))
    return df.withColumn(column, F.when(any_set, F.lit(tag)).otherwise(F.col(column)))


def enrichment_coverage(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Rows per value of an extracted field (NULL as its own group) and their share of all rows."""
    counts = df.groupBy(value.alias(name)).agg(F.count(F.lit(1)).alias("cities")).cache()
    total = counts.agg(F.sum("cities")).first()[0] or 0
    share = F.col("cities") / F.lit(total) if total else F.lit(None)
    return counts.select(name, "cities", share.cast("double").alias("share"))


def score_text(df: DataFrame, text: str, scorer_factory: Callable[[], object], keys: list[str] | None = None,
               rows_per_second: float | None = None, batch_size: int = 32, store: str | None = None,
               per_task: int = 2048) -> DataFrame:
    """A 0..1 score per text from a caller-supplied scorer, paced, with errors kept as data.

    Returns keys, text, score (NULL on error) and error ('' on success). With a ``store``, scores are kept
    there under the text's digest: equal texts are scored once, and a later run scores only texts without a score. A
    null text is then not sent.
    """
    src = df.select(*(keys or []), text)
    call = lambda rows: _called(rows, text, scorer_factory, lambda client, texts: [float(s) for s in client.score(texts)],
                                ("score", "double"), "error", rows_per_second and rows_per_second * 60, batch_size)
    if store is None:
        return call(src).drop("generated_at")
    scores = _fill_store(src, text, store, SCORES, "error", call, per_task).select("digest", "score", "error")
    out = src.withColumn("digest", F.sha2(text, 256)).join(scores, "digest", "left").drop("digest")
    return out.withColumn("error", F.coalesce("error", F.lit("no text")))


def enrich(target: DataFrame, key: str, instruction: str, fields: list[str], outputs: dict[str, str],
           model_factory: Callable[[], object], store: str, mode: str = "overwrite", ask: Column | None = None,
           tag: str = "model", requests_per_minute: float | None = None, options: dict | None = None) -> DataFrame:
    """The whole enrichment: prompt each row, call the model, store the replies, parse, write back, tag.

    ``outputs`` names the reply's fields and their types (see :func:`reply_fields`); absent columns are added.
    ``ask`` limits which rows are sent. ``mode`` is ``overwrite`` (every row takes the reply, NULL
    without one), ``update`` (only rows with a reply change) or ``fill`` (only NULL cells are filled).
    data_source, if there is one, becomes ``tag`` where a reply gave a value. The key travels with the prompt, so the
    write-back never depends on the model echoing it. It must be unique among the rows sent.
    """
    asked = target if ask is None else target.where(ask)
    values = model_values(asked, key, instruction, fields, outputs, model_factory, store, requests_per_minute, options)
    kinds = {n: "string" if k == "json" else k for n, k in outputs.items()}
    before = M.alter_columns(target, add=kinds)
    columns = before.columns
    before = before.withColumns({"_replied": F.lit(None).cast("boolean"), **{f"_old_{n}": F.col(n) for n in outputs}})
    write = {"overwrite": M.overwrite_from, "update": M.update_from, "fill": M.fill_missing_from}[mode]
    after = write(before, values.withColumn("_replied", F.lit(True)), [key], {n: n for n in [*outputs, "_replied"]})
    if "data_source" in columns:
        gained = [F.col(n).isNotNull() & (F.col(f"_old_{n}").isNull() if mode == "fill" else F.lit(True)) for n in outputs]
        after = M.update_where(after, F.col("_replied") & reduce(Column.__or__, gained), {"data_source": F.lit(tag)})
    return after.select(*columns)


def model_values(rows: DataFrame, key: str, instruction: str, fields: list[str], outputs: dict[str, str],
                 model_factory: Callable[[], object], store: str, requests_per_minute: float | None = None,
                 options: dict | None = None) -> DataFrame:
    """(key, outputs): what the model answers for each row; rows whose call failed or whose reply is no
    JSON object are left out."""
    prompts = build_prompts(rows, instruction, fields, key)
    replies = answer_prompts(prompts, store, model_factory, options, requests_per_minute)
    parsed = reply_fields(replies.where(F.col("reply_status") == ""), outputs)
    return parsed.where("parse_ok").select(key, *outputs)
