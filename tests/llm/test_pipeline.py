"""The corpus pipeline on a small table.  The credential in it is made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, passage_dedup, run
from shelfwise.llm.tokens import encoding, tokenizer_file


def test_decisions_take_effect(spark, tmp_path):
    rng = random.Random(12)
    make = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    clean = {i: make(rng.randrange(60, 300)) for i in range(12)}
    passage = make(70)
    secret = "password=b7db7aa4a5fcc78305"
    rows = {**clean, 20: clean[3] + " end", 21: clean[3], 30: "too short", 31: "spam line here\n" * 200,
            40: make(80) + " " + passage, 41: make(80) + " é" + passage, 50: make(90) + " " + secret, 60: None, 61: ""}
    table = [(i, t, "en", "s", len(t or "")) for i, t in rows.items()] + [(5, clean[5], "en", "s", 1)]
    df = spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long")
    df.write.parquet(str(tmp_path / "documents.parquet"))

    docs, kept = df, []
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.schema.names == df.schema.names
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept[0] == sorted([*clean, 5, 20, 21, 40, 41, 50])
    assert kept[1] == kept[2] == kept[3] == sorted([*clean, 40, 41, 50])
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(texts[i] == clean[i] for i in clean)
    assert passage in texts[40] and passage not in texts[41]
    assert secret not in texts[50] and texts[50].endswith("[secret]")

    pieces = {}
    for r in sorted(run(spark, str(tmp_path)).collect(), key=lambda r: r.start):
        pieces.setdefault(r.doc_id, []).extend(np.frombuffer(r.tokens, "<u4").tolist())
    coder = encoding(tokenizer_file())
    assert {i: coder.decode(ids[:-1]) for i, ids in pieces.items()} == texts


def test_passages_go_with_whole_characters_and_nothing_else(spark):
    # Made-up texts that hold replacement characters of their own; é and è share their first byte.
    passage = " ".join(f"p{i}" for i in range(30))
    rows = {1: f"one \ufffd é{passage}é", 2: f"two \ufffd è{passage}è end", 3: "three \ufffd alone"}
    df = spark.createDataFrame([(i, t, len(t)) for i, t in rows.items()], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in passage_dedup(spark, df, "").collect()}
    assert got == {1: rows[1], 2: "two \ufffd è end", 3: rows[3]}


def test_extra_columns_and_missing_ids_pass_through(spark):
    rng = random.Random(4)
    text = " ".join(f"w{rng.randrange(10**6)}" for _ in range(80))
    rows = [(None, text, 1), (7, text, 2), (9, text + " end", 3), (None, "pwd=x9#Kq2!vLp7z " + text[::-1], 4)]
    names = ["mark", "n_words", "kept", "n_removed", "key", "component_id", "my column"]
    df = spark.createDataFrame(rows, "doc_id long, text string, turn int").select(
        "*", F.length("text").cast("long").alias("n_chars"), *[F.col("turn").alias(n) for n in names])
    docs, kept = df, []
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.schema.names == df.schema.names
        got = docs.collect()
        assert all(r[n] == r.turn for r in got for n in names)
        kept.append(sorted(r.turn for r in got))
    assert kept == [[1, 2, 3, 4], [2, 4], [2, 4], [2, 4]]
