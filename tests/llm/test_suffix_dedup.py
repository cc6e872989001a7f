"""Removal of repeated passages against a brute-force version."""

import random

import numpy as np
import pyarrow as pa

from shelfwise.llm.suffix_dedup import SuffixFamily, _Dealer, _pack, _unpack, remove_repeated_passages


def brute(rows, length=50):
    """(id, kept, removed, runs) of each row."""
    top = 2**63 - 1
    starts = {}
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            head = data[i:i + length]
            starts[head] = min(starts.get(head, top), top if key is None else key)
    out = []
    for key, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if starts[data[i:i + length]] < (top if key is None else key):
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((key, bytes(b for b, g in zip(data, gone) if not g), sum(gone), runs))
    return sorted(out, key=str)


def texts(rng):
    words = ["é" * k + chr(97 + k) * 2 for k in range(4)] + [f"w{k}" for k in range(60)]
    make = lambda n: " ".join(rng.choices(words, k=n))
    passages = [make(n) for n in (9, 12, 20, 60, 150)]
    rows = []
    for i in rng.sample(range(1000), 60):
        parts = [make(rng.randrange(40)), rng.choice(passages), make(rng.randrange(30)), rng.choice(passages)]
        rows.append((i, rng.choice(["", " "]).join(parts[rng.randrange(3):])))
    rows += [(2000 + i, rows[i][1]) for i in range(10)] + [(5, None), (6, ""), (7, "short"), (None, rows[0][1])]
    rows += [(None, rows[1][1]), (3000, "ab" * 400), (3001, "ab" * 300), rows[3], (rows[4][0], rows[5][1])]
    return rows


def test_matches_brute_force(spark):
    rows = texts(random.Random(8))
    df = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(rows)], "doc_id long, text string, kept int")
    want = brute(rows)
    for size, parts in ((1 << 20, 1), (3000, 5)):
        got = remove_repeated_passages(df.repartition(parts), "doc_id", bucket_bytes=size)
        assert got.columns == ["doc_id", "kept", "n_removed", "n_spans"]
        assert sorted(((r[0], bytes(r[1]), r[2], r[3]) for r in got.collect()), key=str) == want
    assert remove_repeated_passages(df.limit(0), "doc_id").count() == 0


def test_family_keeps_few_levels():
    rng, family, seen = np.random.default_rng(1), SuffixFamily(), set()
    for batch in range(40):
        codes = rng.integers(0, 5000, 100).astype(np.uint64)
        docs = np.arange(100) // 10 + 10 * batch
        found = family.add(codes, docs)
        for i, code in enumerate(codes.tolist()):
            earlier = code in seen or any(c == code and d < docs[i] for c, d in zip(codes.tolist(), docs))
            assert found[i] == earlier
        seen |= set(codes.tolist())
        assert len(family.levels) <= 8
    assert sum(map(len, family.levels)) >= len(seen)


def test_packages_hold_numbers_in_little_room():
    rng = np.random.default_rng(1)
    stretches, docs = 20_000, 500
    owner = np.sort(rng.integers(0, docs, stretches))
    start, size = rng.integers(0, 30_000, stretches), rng.integers(50, 93, stretches)
    columns = [np.arange(docs), np.arange(docs), owner, start, size, np.zeros(0, np.uint8), np.arange(6)]
    blob = _pack(*columns)
    for given, got in zip(columns, _unpack(blob), strict=True):
        assert np.array_equal(given, got)
    # A start has about 15 random bits and a size 5.4: 2.6 bytes together.
    assert len(blob) < 3.3 * stretches


def test_packages_spend_few_bytes_besides_the_text():
    rng = np.random.default_rng(2)
    docs, length = 600, 1500
    texts = pa.array([rng.bytes(length) for _ in range(docs)], pa.binary())  # made up, and can't be compressed
    dealer = _Dealer(50, np.arange(30), [], np.zeros(1 << 16, np.uint64))
    dealer.add(np.arange(docs), rng.integers(0, 1 << 40, docs), texts)
    stretches = sum(len(part[0]) for parts in dealer.parts.values() for part in parts)
    body = sum(len(part[5]) for parts in dealer.parts.values() for part in parts)
    spent = sum(len(r["blob"][0].as_py()) for r in dealer.rows()) - body
    assert spent < 5 * stretches


def test_repeated_ids_keep_their_own_ranges(spark):
    rng = random.Random(3)
    text = lambda: "".join(rng.choices("abcdefgh ", k=70))
    old = [text() for _ in range(40)]
    rows = [(1, " ".join(old))] + [(k, text() + t) for t in old for k in (7, None)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", bucket_bytes=2000)
    assert sorted(((r[0], bytes(r[1]), r[2], r[3]) for r in got.collect()), key=str) == brute(rows)
