"""The corpus pipeline and its stages over small made-up documents, odd ones included."""

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, note string"


def _document(rng, words=60):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(8)
    texts = {i: _document(rng) for i in range(12)}
    passage = _document(rng, 40)
    texts |= {20: texts[0], 21: texts[1] + " end", 22: _document(rng) + "\n" + passage, 23: passage + "\n" + _document(rng),
              30: None, 31: "", 32: "too short", 33: "same words here " * 60}
    rows = [(i, t, "en", f"site{i % 3}.example", len(t or ""), f"n{i}") for i, t in texts.items()]
    return [*rows, rows[2], (None, _document(rng), None, None, None, None)]


def _texts(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_each_stage_keeps_its_columns(spark, documents):
    docs = spark.createDataFrame(documents, SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.dtypes == docs.dtypes, name
        assert all(r.note == f"n{r.doc_id}" for r in out.where("doc_id IS NOT NULL").collect()), name
        assert stage(spark, docs.limit(0), "").count() == 0, name


def test_decisions_take_effect(spark, documents):
    docs = spark.createDataFrame(documents, SCHEMA)
    stages = dict(corpus_pipeline.STAGES)
    before = _texts(docs)
    assert set(before) - set(_texts(stages["quality"](spark, docs, ""))) == {30, 31, 32, 33}
    assert set(before) - set(_texts(stages["near duplicates"](spark, docs, ""))) == {20, 21}
    cleaned = _texts(stages["passages"](spark, docs, ""))
    assert cleaned[22] == before[22] and len(cleaned[23]) < len(before[23]) and set(cleaned) == set(before)


def test_the_whole_run(spark, documents, tmp_path):
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    rows = packed.collect()
    # The only line of document 20 occurs in document 0, so of its text just the closing id is left.
    assert {r.doc_id for r in rows} == {*range(12), 20, 22, 23, None} and {r.length for r in rows if r.doc_id == 20} == {1}
    assert all(r.offset + r.length <= 2048 for r in rows)
