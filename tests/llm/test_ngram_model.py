"""Counts, base scores and the model itself against plain recomputation."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shelfwise.llm import ngram_model
from shelfwise.llm.ngram_model import score_texts


def corpus():
    rng = random.Random(9)
    follow = {w: rng.sample(range(300), 6) for w in range(300)}
    rows = []
    for i in range(400):
        word, words = rng.randrange(300), []
        for _ in range(rng.randrange(1, 120)):
            words.append(f"W{word}é")
            word = rng.choice(follow[word]) if rng.random() < 0.8 else rng.randrange(300)
        rows.append((i, " \n".join(words)))
    return rows + [(400, None), (401, ""), (402, "Never\x0bseen"), (402, "Never\x0bseen"), (None, "W1É w1é")]


def tokens(text):
    fold = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", fold) + [None]


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "RANGE_BYTES", 20000)
    rows = corpus()
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, score int")
    got = score_texts(df.repartition(3), "doc_id", F.col("doc_id") % 5 == 1).collect()
    train = [tokens(t) for k, t in rows if k is None or k % 5 != 1]
    word = Counter(w for t in train for w in t)
    pair = Counter(p for t in train for p in zip([None, *t], t))
    total, distinct = sum(word.values()), len(word)
    assert len(got) == len(rows)
    texts = {k: tokens(t) for k, t in rows}
    gain = ends = 0
    for r in got:
        mine = texts[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(mine), sum(word[w] > 0 for w in mine)) and r.train_tokens == total
        base = sum(math.log10((word[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in mine)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.held_out == ((r.doc_id or 0) % 5 == 1) and r.score <= 0
        if r.held_out:
            gain += r.score - r.base_score
            ends += len(mine)
    assert gain / ends > 0.5  # each unseen word is over three times as likely as by single words
    assert pair


def test_probabilities_sum_to_one(spark):
    # Held-out texts "a x" for every known x and one unknown word share their first token and their end's context.
    words = ["a", "b", "c", "d"]
    rows = [(i * 2, t) for i, t in enumerate(["a b c", "a b d", "a c", "b a b", "c a d d"] * 4)]
    asked = [(i * 2 + 1, w) for i, w in enumerate([*words, "", "new"])]
    df = spark.createDataFrame(rows + asked, "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(df, "doc_id", F.col("doc_id") % 2 == 1).collect()}
    empty = 10 ** got[9].score
    assert 0 < empty < 1 and all(10 ** got[k].score < 1 - empty for k in (1, 3, 5, 7, 11))
    assert sum(10 ** got[k].score for k in (1, 3, 5, 7, 9, 11)) <= 1 + 1e-9


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(df.limit(0), "doc_id", F.lit(False)).count() == 0
    alone = score_texts(df, "doc_id", F.lit(True)).first()
    assert (alone.n_tokens, alone.n_known, alone.train_tokens, alone.base_score, alone.score) == (3, 0, 0, 0.0, 0.0)
