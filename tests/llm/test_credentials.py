"""Secret scans: patterns, guess costs, redaction.  All credentials here are made up for the tests."""

import hashlib
import itertools
import random
import re
import time

from shelfwise.llm.credentials import (COMMON, MIN_GUESSES, _brute, find_secrets, guess_cost, redact,
                                       redact_secrets, scan_secrets, word_ranks)

RANKS = {w: i + 1 for i, w in enumerate(COMMON)}


def test_costs_order_weak_and_strong_values():
    weak = ["password", "Dragon2019", "aaaaaaaaaaaaaaaaaaaaaaa", "abcabcabcabcabc", "qwertyuiop", "12/05/1987", "a" * 5000]
    strong = ["x9#Kq2!vLp7", "b7db7aa4a5fcc78305", "Tr0ub4dor&3zQ", "zK" + "q7!R" * 2 + "pW0x"]
    assert all(guess_cost(v, RANKS) < MIN_GUESSES for v in weak), [guess_cost(v, RANKS) for v in weak]
    assert all(guess_cost(v, RANKS) >= MIN_GUESSES for v in strong)


def test_cost_is_the_minimum_over_all_splits():
    words = {"dragon": 6, "rag": 900, "one": 20, "hello": 40}
    import math
    for value in ["dragonone", "xdragon", "helloxone", "ragonehello"]:
        best = math.inf
        for cuts in itertools.product([0, 1], repeat=len(value) - 1):
            parts, last = [], 0
            for i, c in enumerate([*cuts, 1], 1):
                if c:
                    parts.append(value[last:i])
                    last = i
            cost = sum(math.log10(words[p] + 1) if p in words else sum(map(_brute, p)) for p in parts)
            best = min(best, cost)
        assert abs(guess_cost(value, words) - best) < 1e-9


def test_base_patterns_follow_their_definition():
    texts = ["é password=\"abc123def\" and TOKEN : 'short' x", "secret=token: abcdefg", "AKIA" + "B" * 15,
             "AKIA" + "B" * 16 + " " + "0af" * 8 + "g" + "0af" * 7, "api_key=" + "deadbeef" * 4, "paſſword=abcdefgh"]
    for text in texts:
        want = [("assign", *m.span()) for m in re.finditer(
            r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
            if len(m[1]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(x for x in find_secrets(text) if x[0] != "guess") == sorted(want)


def test_context_values_and_prose():
    prose = "The password is understanding. Understanding matters; a secret was understanding."
    assert find_secrets(prose) == []
    text = "My passphrase is x9#Kq2!vLp7z. ok"
    assert [(k, text[s:e]) for k, s, e in find_secrets(text)] == [("guess", "x9#Kq2!vLp7z")]
    assert redact(text) == "My passphrase is [secret]. ok"


def test_names_of_keys_are_context():
    for name in ["SECRET_KEY = ", "secret-key: ", "DJANGO_SECRET_KEY='", "encryption key is ", "signingKey=", "api_key => "]:
        text = f"{name}x9#Kq2!vLp7z"
        assert [(k, text[s:e]) for k, s, e in find_secrets(text) if k == "guess"] == [("guess", "x9#Kq2!vLp7z")], name


def test_repeated_values_stay_secret():
    prose = " ".join("abcdefghij"[i // 10] * 3 + "abcdefghij"[i % 10] * 3 for i in range(100))
    text = f"pwd=hGtRwqLpZxKm {prose} pwd=hGtRwqLpZxKm and then hGtRwqLpZxKm"
    assert [text[s:e] for _, s, e in find_secrets(text)] == ["hGtRwqLpZxKm"] * 2
    # Words that the text uses in other places stay cheap, however often the value stands there.
    assert find_secrets("pwd=market-garden, pwd=market-garden: a garden by the market") == []


def test_time_grows_with_the_number_of_credentials():
    rng, seconds = random.Random(3), []
    for n in (2000, 8000):
        text = "\n".join("pwd: " + "".join(rng.choices("abcdefghkmnpqrstuvwxyz", k=12)) for _ in range(n))
        start = time.process_time()
        assert len(find_secrets(text)) > 0.99 * n
        seconds.append(time.process_time() - start)
    assert seconds[1] < 8 * seconds[0]


def test_words_of_the_corpus_cost_little_but_copied_secrets_do_not(spark):
    texts = [f"the harbourmaster walked {i}" for i in range(20)] + ["pwd=hGtRwqLpZxKm"] * 30
    texts += ["pwd=harbourmaster", "pwd=harbourmister"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    ranks = word_ranks(df)
    assert "harbourmaster" in ranks and "hgtrwqlpzxkm" not in ranks and "harbourmister" not in ranks
    assert [r.n_guess for r in scan_secrets(df).orderBy("doc_id").collect()] == [0] * 20 + [1] * 30 + [0, 1]


def test_tables_with_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (2, "token = \"0cab398dc11d1a2a11dc6572\"", "c"), (None, "plain " * 40000, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {(r.doc_id, r.n_hex): r for r in scan_secrets(df).collect()}
    assert got[2, 1].spans == "assign:0:33,hex:9:33" and got[1, 0].spans == ""
    assert got[2, 1].base_sha256 == hashlib.sha256(b"assign:0:33,hex:9:33").hexdigest()
    assert sorted(r.text[:20] for r in redact_secrets(df).collect()) == ["", "", "[secret]\"", ("plain " * 9)[:20]]
    assert scan_secrets(df.limit(0)).count() == 0
