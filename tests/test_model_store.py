"""Stored model answers: nothing is paid twice, also after a crash; typed replies; values published as history."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from strata.operators import enrich as E
from strata.operators import tables as M


def _logging_model(log, deadly=None):
    """A made-up model that notes each prompt it gets. At ``deadly`` its whole process dies, once others have answered."""

    class Model:
        def generate(self, prompts, options):
            for p in prompts:
                with open(os.path.join(log, p), "a") as f:
                    f.write("x")
            if deadly in prompts:
                time.sleep(4)
                os._exit(1)
            if any(p.startswith("bad") for p in prompts):
                raise ValueError("refused")
            return [p.upper() for p in prompts]

    return Model


def _calls(log):
    return {name: os.path.getsize(os.path.join(log, name)) for name in os.listdir(log)}


def test_a_killed_task_loses_no_stored_reply(spark, tmp_path):
    log, store = tmp_path / "log", str(tmp_path / "store")
    log.mkdir()
    prompts = spark.createDataFrame([(i, f"p{i}") for i in range(40)] + [(40, "p1"), (41, None)], "id long, prompt string")
    with pytest.raises(Exception):
        E.answer_prompts(prompts, store, _logging_model(str(log), "p7"), per_task=4, batch_size=4)
    stored = {r.prompt for r in E.read_store(spark, store, E.REPLIES).collect()}
    assert stored and "p7" not in stored
    got = E.answer_prompts(prompts, store, _logging_model(str(log)), per_task=4, batch_size=4).collect()
    assert {(r.id, r.reply) for r in got} == {(i, f"P{i}") for i in range(40)} | {(40, "P1"), (41, None)}
    assert {r.reply_status for r in got if r.prompt} == {""} and [r.reply_status for r in got if not r.prompt] == ["no prompt"]
    assert all(_calls(log)[p] == 1 for p in stored)


def test_only_failed_prompts_are_sent_again(spark, tmp_path):
    log, store = tmp_path / "log", str(tmp_path / "store")
    log.mkdir()
    prompts = spark.createDataFrame([("good",), ("bad",)], "prompt string")
    for run in ("1", "2"):
        got = {r.prompt: r for r in E.answer_prompts(prompts, store, _logging_model(str(log)), run=run, batch_size=1).collect()}
        assert got["good"].reply == "GOOD" and "refused" in got["bad"].reply_status
    assert _calls(log) == {"good": 1, "bad": 2}
    assert E.answer_prompts(prompts.limit(0), str(tmp_path / "none"), _logging_model(str(log))).count() == 0


def _scorer():
    class Scorer:
        def score(self, texts):
            return [len(t) / 10 for t in texts]

    return Scorer()


def test_equal_texts_are_scored_once(spark, tmp_path):
    docs = spark.createDataFrame([(1, "abc"), (2, "abc"), (3, None), (4, "")], "id long, text string")
    for _ in range(2):
        got = E.score_text(docs, "text", _scorer, keys=["id"], store=str(tmp_path / "scores")).collect()
        assert sorted((r.id, r.score, r.error) for r in got) == [(1, 0.3, ""), (2, 0.3, ""), (3, None, "no text"), (4, 0.0, "")]
    assert E.read_store(spark, str(tmp_path / "scores"), E.SCORES).count() == 2


def test_reply_fields_are_typed(spark):
    # Made-up replies.
    replies = ['```json\n{"n": 5, "t": "a\\n```b\\"", "j": {"k": [1]}}\n```', '{"n": "7", "t": null, "j": null}', '{"n": "x"}', "sorry", None, "[1]"]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(replies)], "i int, reply string")
    got = E.reply_fields(df, {"n": "bigint", "t": "string", "j": "json"}).drop("reply").collect()
    assert [tuple(r) for r in sorted(got)] == [(0, True, 5, 'a\n```b"', '{"k":[1]}'), (1, True, 7, None, None), (2, True, None, None, None),
                                               *[(i, False, None, None, None) for i in (3, 4, 5)]]


def test_values_are_published_once(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    history = spark.createDataFrame([(1, 5, None, day(1), None, True), (2, 6, None, day(1), day(2), False), (2, 7, None, day(3), None, True)],
                                    "k long, v int, p double, effective_time timestamp, discontinue_time timestamp, status_flag boolean")
    values = spark.createDataFrame([(2, 1.5), (9, 2.5)], "k long, p double")
    first = M.publish_values(history, values, "k", F.lit(day(9)))
    assert sorted(map(tuple, first.collect()), key=str) == sorted([
        (1, 5, None, day(1), None, True), (2, 6, None, day(1), day(2), False),
        (2, 7, None, day(3), day(9) - dt.timedelta(seconds=1), False), (2, 7, 1.5, day(9), None, True)], key=str)
    again = M.publish_values(first, values, "k", F.lit(day(12)))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, first.collect()), key=str)
    with pytest.raises(ValueError):
        M.publish_values(history, values.union(values), "k", F.lit(day(9)))
