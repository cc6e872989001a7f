"""The divergence audit against a plain recomputation with Python's integers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from shelfwise.llm import divergence as dv


def brute(rows, min_docs=10):
    groups, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = sorted(t for t, n in seen[lang].items() if n >= min_docs)
        mine = {s: {t: c[t] for t in kept} for (of, s), c in groups.items() if of == lang}
        whole = {t: sum(c[t] for c in mine.values()) for t in kept}
        share = lambda c: {t: 1 + 10**9 * (n + 2) // (sum(c.values()) + 2 * len(kept)) for t, n in c.items()}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: share(c) for s, c in mine.items()}, share(whole)
        for s in mine:
            pairs = [(sum(f(p[s][t], p[o][t]) for t in kept), o) for o in mine if o != s]
            terms = [(f(p[s][t], q[t]), t) for t in kept if mine[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found = sorted(found, key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(found, 1)
                        if part == "pair" or i <= 10]
    return sorted(out)


def corpus(rng):
    words = ["".join(rng.choices("abcdé漢Z", k=rng.randrange(1, 5))) for _ in range(70)]
    rows = []
    for i in range(300):
        lang = rng.choice(["en", "fr", None, ""])
        source = "hot" if i % 3 == 0 else rng.choice(["s1", "s2", "s3", "é", None])
        tilt = [1 / (1 + (j * (len(source or "") + 1)) % 70) for j in range(70)]
        rows.append((rng.choice([" ", "-", "[", "\x7f"]).join(rng.choices(words, tilt, k=rng.randrange(60))), lang, source))
    return rows + [(None, "en", "silent"), ("", "xx", "a"), ("only here", "xx", "b"), rows[0], ("ab " * 50000, "en", "s1")]


def test_matches_brute_force(spark, monkeypatch):
    rows = corpus(random.Random(5))
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "text string, lang string, source string, term int")
    got = dv.source_divergence(df.repartition(5))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == brute(rows)
    assert dv.source_divergence(df.limit(0)).count() == 0


def test_terms_are_accumulated_in_any_portions(spark):
    terms, groups = dv._prepared(spark.createDataFrame(corpus(random.Random(6)), "text string, lang string, source string"),
                                 "text", "lang", "source", 10)
    rows = (terms.join(groups, ["lang", "source"]).select("lang", "term", "source", "n", "total", "terms")
            .orderBy("lang", "term").toArrow())
    sums = []
    for portions in ([rows], [rows.slice(0, 40), rows.slice(40)]):
        total = Counter()
        if len(portions) == 2:  # a portion ends with a term
            last = 40 - dv._run_at_end(portions[0])
            portions = [rows.slice(0, last), rows.slice(last)]
        for batch in (b for part in portions for b in dv._accumulated(part.combine_chunks())):
            for lang, source, item, value in zip(*(c.to_pylist() for c in batch.columns)):
                total[lang, source, item] += value
        sums.append({k: v for k, v in total.items() if v})
    assert sums[0] == sums[1] and sums[0]


def test_shares_of_huge_counts_are_exact():
    for count, total in [(3 * 10**14 + 7, 8 * 10**14 + 1), (2, 10**14 + 3), (10**9, 10**9)]:
        want = 1 + 10**9 * count // total
        assert dv.share(count, total) == want == dv.share(np.array([count]), np.array([total]))[0]
