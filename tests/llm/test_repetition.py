"""Repetition rules against a brute-force search."""

import random
import re
from collections import Counter

import numpy as np

from shelfwise.llm.repetition import longest_repeats, repetition_rules


def brute(ids):
    n, out = len(ids), [0] * len(ids)
    for i in range(n):
        for j in range(n):
            k = 0
            while i != j and max(i, j) + k < n and ids[i + k] == ids[j + k]:
                k += 1
            out[i] = max(out[i], k)
    return out


def test_longest_repeats_match_brute_force():
    rng = random.Random(1)
    for _ in range(150):
        ids = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(40))]
        assert longest_repeats(np.array(ids, np.uint64)).tolist() == brute(ids)


def test_measures_and_verdict(spark):
    rng = random.Random(2)
    fresh = " ".join(f"w{i}é" for i in range(300))
    block = " ".join(f"b{i}" for i in range(60))
    texts = [fresh, f"{fresh} {block} x {block}", f"{block}\n{block}\n{block}", "", None, "a|b #1\n\n a|b #1\na|b #1",
             " ".join(rng.choice("abcd") for _ in range(400)), f"{fresh} {fresh[:1400]}", fresh, "word " * 30000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, fresh, None)]
    got = repetition_rules(spark.createDataFrame(rows, "doc_id long, text string, kept string")).collect()
    assert len(got) == len(rows)
    by = {r.doc_id: r for r in got}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(found[k:k + 3]) for k in range(len(found) - 2))
        repeated = {k + d for k in range(len(found) - 2) if windows[tuple(found[k:k + 3])] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        r = by[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(found), sum(map(len, found)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(found) < 50 or 100 * len(repeated) > 50 * len(found))
    assert [by[i].kept for i in range(10)] == [True, True, False, False, False, False, False, False, True, False]
    assert (by[1].longest_repeat, by[1].covered_words) == (60, 120)
    assert by[7].longest_repeat > 100 and by[None].kept


def test_a_block_pasted_between_fresh_words_is_rejected(spark):
    fresh = [" ".join(f"w{k}n{i}" for i in range(100)) for k in range(4)]
    block = " ".join(f"b{i}" for i in range(80))
    text = f"{fresh[0]} {block} {fresh[1]} {block} {fresh[2]} {block} {fresh[3]}"
    r = repetition_rules(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (r.n_words, r.covered_words, r.longest_repeat) == (640, 240, 80)
    assert not r.base_failed and not r.kept


def test_empty_table(spark):
    assert repetition_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0
