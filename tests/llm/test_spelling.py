"""Spelling variants against a brute-force version."""

import random
import re
import zlib
from collections import Counter

import numpy as np

from shelfwise.llm.spelling import crc32, document_spellings, near_words, neighbourhood, spelling_variants, word_counts


def near(a, b):
    """Exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_counts(rows, damage=199):
    n = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{key}:{run}".encode())
            if h % damage == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            n[run] += 1
    return n


def brute_variants(counts):
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    form, out = {}, []
    for w in n:
        others = sorted((v for v in n if near(w, v)), key=lambda v: (-n[v], v))
        form[w] = others[0] if others and n[others[0]] >= 5 * n[w] else None
        out.append([w, form[w], len(others)])
    for row in out:
        root = row[0]
        while form[root]:
            root = form[root]
        row.append(root)
    return sorted((w, f, root, n[w], k, n[f] if f else None) for w, f, k, root in out)


def test_matches_brute_force(spark, tmp_path):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcé", k=rng.randrange(5, 9))) for _ in range(150)]
    words += ["ÉTRANGE", "étrange", "x÷y×zabc", "Harbour", "harbour", "harbours"]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(i, rng.choice([" ", "\n", "1", "ı"]).join(rng.choices(words, weights, k=rng.randrange(400)))) for i in range(90)]
    rows += [(200, None), (201, ""), (202, "12 !?"), (203, "harbour " * 30000), rows[0]]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, word string")
    df.repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    want = brute_counts(rows)
    assert dict(word_counts(df, "doc_id", damage=199).where("word != ''").collect()) == {w: c for w, c in want.items() if w}
    got = document_spellings(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == brute_variants(want)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert word_counts(df.limit(0), "doc_id").count() == spelling_variants(word_counts(df.limit(0), "doc_id")).count() == 0


def test_forms_lead_to_one_root(spark):
    counts = spark.createDataFrame([("lettersabcd", 5), ("lettersabc", 25), ("lettersab", 125), ("lettersa", 625),
                                    ("letters", 3125), ("another", 7)], "word string, n long")
    got = {r.word: r.root for r in spelling_variants(counts).collect()}
    assert got == {w: "letters" for w in got if w != "another"} | {"another": "another"}


def test_neighbourhoods_are_never_broadcast(spark, tmp_path):
    spark.createDataFrame([("harbour", 50), ("harbours", 5)], "word string, n long").write.parquet(str(tmp_path / "words"))
    found = near_words(spark.read.parquet(str(tmp_path / "words")))
    assert sorted(map(tuple, found.collect())) == [("harbour", 50, "harbours", 5), ("harbours", 5, "harbour", 50)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_neighbourhoods_and_checksums():
    assert neighbourhood("01") == {"01", "0", "1"} | {a + b for a in "01234567" for b in "1"} | {
        "0" + b for b in "01234567"} | {x for a in "01234567" for x in (a + "01", "0" + a + "1", "01" + a)}
    raw = np.frombuffer(b"spelling", np.uint8)
    got = crc32(raw, np.array([0, 2, 5]), np.array([8, 5, 5]), np.array([0, zlib.crc32(b"7:"), 9], np.uint32))
    assert got.tolist() == [zlib.crc32(b"spelling"), zlib.crc32(b"7:ell"), 9]
