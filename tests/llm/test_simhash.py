"""Fingerprints and near-duplicate groups against a brute-force version."""

import random

import xxhash
from pyspark.sql import functions as F

from shelfwise.llm.simhash import fingerprint, fingerprint_links, near_duplicates
from shelfwise.operators.components import connected_components


def plain_print(text, n=4):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def groups(prints, bits):
    """Key -> smallest key reachable, from all pairs."""
    out = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and out[b] < out[a]:
                    out[a], changed = out[b], True
    return out


def test_fingerprint_matches_plain_version():
    for text in ["", "  ", "One", "one Two three", "A b c d e É f", "x y " * 50, " a b\x0bc\td e"]:
        assert fingerprint(text.encode(), 4) % 2**64 == plain_print(text)


def test_links_match_brute_force(spark):
    rng = random.Random(3)
    prints = {}
    for k in range(0, 400, 20):
        base = rng.getrandbits(64)
        for j in range(20):
            base ^= sum(1 << rng.randrange(64) for _ in range(rng.randrange(7)))
            prints[k + j] = base % 2**64
    signed = {k: p - 2**64 * (p >> 63) for k, p in prints.items()}
    df = spark.createDataFrame([(p,) for p in set(signed.values())], "print long")
    for bits in (0, 1, 4):
        got = {r.node: r.component for r in connected_components(fingerprint_links(df, bits), "a", "b").collect()}
        want = groups(prints, bits)
        for a in prints:
            for b in prints:
                assert (want[a] == want[b]) == (got.get(signed[a], signed[a]) == got.get(signed[b], signed[b]))


def test_documents_with_odd_rows(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    long = [" ".join(rng.choices(words, k=400)) for _ in range(6)]
    texts = {10 + i: t for i, t in enumerate(long)}
    texts |= {20 + i: t + " end" for i, t in enumerate(long)} | {30: long[0].upper(), 40: None, 41: "", 42: " \n"}
    rows = [(k, t, "x") for k, t in texts.items()] + [(10, texts[10], "y"), (None, texts[11], None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print string"), "doc_id").collect()
    want = groups({k: plain_print(t) for k, t in texts.items()}, 4)
    assert len(got) == len(rows)
    assert all(r.component_id == want[r.doc_id if r.doc_id is not None else 11] for r in got)
    empty = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print string")
                            .where(F.lit(False)), "doc_id")
    assert empty.count() == 0
