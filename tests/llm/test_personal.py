"""Personal data: fixed patterns against Python's, learned spans on held-out texts.  All data here is made up."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.personal import _BLOCK, KINDS, PersonalDataModel, _examples, _running, learn_personal_data, scan_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FIXED_ONLY = PersonalDataModel([], [], {})


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def brute(text):
    spans = []
    for kind in KINDS:
        for m in re.finditer(PATTERNS[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                spans.append((kind, m.start(), m.end()))
    return spans


def card(rng):
    body = "".join(rng.choices("0123456789", k=15))
    return next(body + d for d in "0123456789" if luhn(body + d))


def texts(rng):
    parts = ["a@b.c_d@e.f", "x.y%z@mail-1.example.org", "@@", "me@", "1.2.3.4.5", "001.0255.3.4", "256.1.1.1", "+49 (30) 1234-567.",
             "+1", "+1 2", "+123456789012345678", "é漢", "\n", "-", "17", "word", "10.0.0.1"]
    rows = ["".join(rng.choice(parts + [card(rng), " ".join(re.findall("....", card(rng)))]) + rng.choice(["", " ", ".", "\n"])
                    for _ in range(rng.randrange(30))) for _ in range(150)]
    return rows + [None, "", "a" * 3000, "9" * 3000, "1 " * 3000 + card(rng), "jo@example.org " * 1500, "+" * 3000, rows[0]]


def test_fixed_patterns_match_brute_force(spark):
    rows = texts(random.Random(1))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, spans string")
    for r in scan_personal_data(df, model=FIXED_ONLY).collect():
        want = brute(rows[r.doc_id])
        listed = ",".join(f"{k}:{s}:{e}" for k, s, e in want)
        assert r.spans == listed, rows[r.doc_id][:200]
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r[f"n_{k}"] for k in KINDS] == [sum(s[0] == k for s in want) for k in KINDS]


def test_very_long_texts_take_linear_time(spark):
    df = spark.createDataFrame([("a" * 2_000_000,), ("9" * 2_000_000,), ("a.@" * 700_000,)], "text string")
    start = time.monotonic()
    assert [r.spans for r in scan_personal_data(df, model=FIXED_ONLY).collect()] == [""] * 3
    assert time.monotonic() - start < 60


@pytest.fixture(scope="module")
def learned(spark):
    rng, rows = random.Random(5), []
    words = "the garden is open at noon. Visitors meet at three, then walk. We sold 120 of 4500 units at 17.50 each".split()
    for i in range(600):
        prose = lambda: " ".join(rng.choices(words, k=12))
        data = [f"{rng.choice(words).strip('.,')}{i}@mail{i % 9}.example.com", f"{rng.randrange(256)}.{i % 256}.7.{i % 99}", card(rng),
                f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"][i % 4]
        rows.append((i, f"{prose()} {data if i % 2 else ''} {prose()} order {rng.randrange(10**7, 10**9)} {prose()}"))
        rows.append((i + 1000, f"{prose()} {data if i % 2 == 0 else prose()} {prose()}"))
    return learn_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))


def test_disguised_data_is_found_and_prose_is_not(spark, learned):
    hidden = {"Write to garden812 (at) mail4.example dot com today": ("email", "garden812 (at) mail4.example dot com"),
              "the garden, please call: 617-555-8231 at noon": ("phone", "617-555-8231")}
    plain = ["We meet at noon. Then we walk", "sold 120 of 4500 units at 17.50 each", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*hidden, *plain])], "doc_id long, text string")
    got = {r.doc_id: r for r in scan_personal_data(df, model=learned).collect()}
    for i, (text, (kind, part)) in enumerate(hidden.items()):
        start = text.index(part)
        assert f"{kind}:{start}:{start + len(part)}" in got[i].spans.split(",")
        assert got[i].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert [got[i].spans for i in range(len(hidden), len(got))] == [""] * len(plain)


def test_learned_spans_touch_no_fixed_one(spark, learned):
    text = "mail jo@example.org or garden812 (at) mail4.example dot com, call +1 (617) 555-8231 or call 617-555-8231"
    got = scan_personal_data(spark.createDataFrame([(text,)], "text string"), model=learned).first()
    spans = [(k, int(s), int(e)) for k, s, e in (x.split(":") for x in got.spans.split(","))]
    fixed = brute(text)
    assert set(fixed) <= set(spans) and len(spans) > len(fixed)
    assert all(e <= a or b <= s for k, s, e in set(spans) - set(fixed) for _, a, b in fixed)


def test_every_document_supplies_examples(spark):
    df = spark.range(30_000, numPartitions=4).select(F.format_string("order %08d", "id").alias("body"))
    got = _examples(df).where("kind = 'phone' and label = 0").agg(F.count("features"), F.sum("times")).first()
    assert got[1] == 30_000 and got[0] < 10


def test_a_table_without_examples_adds_no_spans(spark):
    df = spark.createDataFrame([(1, "plain words")], "doc_id long, text string")
    assert scan_personal_data(df).first().spans == ""
    assert scan_personal_data(df.limit(0)).count() == 0


def test_running_totals_of_long_arrays(spark):
    for n in (0, 1, _BLOCK, _BLOCK + 1, 3 * _BLOCK + 7):
        values = [i % 11 for i in range(n)]
        df = spark.createDataFrame([(values,)], "v array<int>")
        got = df.select(_running(F.col("v"), lambda a, b: a + b)).first()[0]
        assert got == [sum(values[:i + 1]) for i in range(n)]
