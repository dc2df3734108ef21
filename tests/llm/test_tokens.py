"""Encoders against the tokenizers library, packing and the training order against their laws."""

import os
import random
import zlib
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.bpe import decode_documents, decoder_of, digest_round_trip, encode_documents, encoder_of
from strata.llm.packing import document_pieces, pack_pieces
from strata.llm.tokens import fast_encoder, tokenizer_file
from strata.llm.training_order import permute, read_manifest, read_slots, token_stream, write_training_order


def made_up_texts(seed, n=1500):
    rng = random.Random(seed)
    bits = ["the", " ", "  ", "\n", "\t", " \n", "'s", "'ll", "é", "𝔘", " ", " ", "123", "!!", "<|endoftext|>", "a" * 9, "xy", "中文",
            "ing", "tion", "\x1c", "\x85", "\r\n", "Th", "re", "er", "in", "on", "at", "|", "__", "--", "퟿", "é", ".", ","]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(40))) for _ in range(n)]
    texts += ["".join(rng.choice("abcdeinorst") for _ in range(rng.randrange(60))) for _ in range(n)]
    return texts + ["", " ", "<|endoftext|>", "x" * 30_000, "ab " * 20_000]


def test_encoders_match_the_library():
    with open(tokenizer_file()) as f:
        source = f.read()
    library = Tokenizer.from_str(source)
    texts = made_up_texts(1)
    slow, decoder = encoder_of(source), decoder_of(source)
    for encoder in (fast_encoder(source), slow):
        for text, ids in zip(texts, encoder.encode(texts)):
            ids = np.frombuffer(ids, dtype=np.uint32)
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
            assert decoder.decode(ids).decode() == text


def test_documents_survive_a_round_trip(spark):
    rows = [(i, t, 1) for i, t in enumerate(made_up_texts(2, 40))] + [(5, None, None), (None, "null id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    path = tokenizer_file(os.environ["TOKENIZER_DIR"])
    got = decode_documents(encode_documents(docs, path), path).collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == sorted((str(i), t or "") for i, t, _ in rows)
    for r in digest_round_trip(encode_documents(docs, path), path).where("doc_id != 5").collect():
        ids = Tokenizer.from_file(path).encode(rows[r.doc_id][1], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(rows[r.doc_id][1].encode()).hexdigest())
    assert encode_documents(docs.limit(0), path).count() == 0


def test_packing(spark):
    path = tokenizer_file()
    rng = random.Random(7)
    rows = [(i, "word " * rng.choice([0, 1, 5, 30, 30, 30, 64, 90, 300])) for i in range(700)] + [(7, None), (7, None), (None, "a b")]
    docs = spark.createDataFrame([r + (1,) for r in rows], "doc_id long, text string, offset int")
    got = pack_pieces(document_pieces(docs, path, 128), 128).collect()
    library = Tokenizer.from_file(path)
    sizes = [len(library.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows]
    assert sum(r.length for r in got) == sum(sizes) and len(got) == sum(-(-s // 128) for s in sizes)
    assert all(r.length == 128 for r in got if r.piece > 0)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    assert len(sequences) <= best_fit(sorted((r.length for r in got), reverse=True), 128)
    assert pack_pieces(document_pieces(docs.limit(0), path)).count() == 0


def best_fit(sizes, capacity):
    rooms = []
    for size in sizes:
        fitting = [r for r in rooms if r >= size]
        room = min(fitting) if fitting else capacity
        if fitting:
            rooms.remove(room)
        rooms.append(room - size)
    return len(rooms)


def test_training_order(spark, tmp_path):
    for count in (1, 2, 3, 17, 1000, 4097):
        assert sorted(permute(np.arange(count), count, 5)) == list(range(count))
    assert (permute(np.arange(1000), 1000, 5) != permute(np.arange(1000), 1000, 6)).sum() > 900
    path, library = tokenizer_file(), Tokenizer.from_file(tokenizer_file())
    texts = [t for t in made_up_texts(3, 60)] + [None]
    table, groups = str(tmp_path / "table"), {"parquet.block.row.count.limit": 10}
    spark.createDataFrame([(t, 2) for t in texts], "text string, slot int").repartition(3).write.options(**groups).parquet(table)
    place = F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    orders = []
    for split in ("128m", "1k"):  # the order doesn't depend on how the files are split
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        docs, folder = spark.read.parquet(table).select("*", *place), str(tmp_path / split)
        stream = token_stream(docs, path)
        got = sorted(write_training_order(stream, folder, 9, 64, 50).collect())
        assert [r.slot for r in got] == list(range(len(got))) and sum(r.documents for r in got) == len(texts)
        read = list(read_slots(folder, 0, 10**6))
        assert [zlib.crc32(s.tobytes()) for s in read] == [r.ids_crc32 for r in got]
        assert all((a == b).all() for a, b in zip(read_slots(folder, 77, 60), read[77:137], strict=True))
        orders.append((stream.select("part", "run").distinct().count(), got))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert orders[0][0] == 3 < orders[1][0] and orders[0][1] == orders[1][1]
    ids = [i for r in sorted(docs.collect(), key=lambda r: (r.file, r.row)) for i in [*library.encode(r.text or "", add_special_tokens=False).ids, 0]]
    assert read_manifest(folder) == {"sequences": -(-len(ids) // 64), "length": 64, "id_bytes": 2, "shard_size": 50, "key": 9}
    corpus = np.concatenate([read[slot] for slot in permute(np.arange(len(read)), len(read), 9)])
    assert corpus[: len(ids)].tolist() == ids and not corpus[len(ids) :].any()
    assert write_training_order(token_stream(docs.limit(0), path), str(tmp_path / "none"), 9).count() == 0
    assert list(read_slots(str(tmp_path / "none"), 0, 5)) == []
