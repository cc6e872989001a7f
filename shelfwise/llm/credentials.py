"""Secret scans: fixed patterns, and guess costs of values that stand where credentials do.

Three patterns find assigned secrets, access key ids and long hexadecimal
strings.  Other values that follow a credential word are judged by how many
guesses an informed attacker would need: dynamic programming splits the value
into words, dates, repeats, keyboard walks and brute-force spans so that the
logarithms of their guesses add up to the least, and values at or above
``MIN_GUESSES`` are secrets.  Words are common passwords, the words that most
texts of the corpus use, by rank, and any word that the same text uses
elsewhere, so ordinary prose after "password is" costs little.  Repeating a
value makes it no easier to guess, so places where the value itself stands
again, in the same case, are no such use: neither in its text nor in the ranks.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import text as tx

KINDS = ("assign", "access", "hex", "guess")
MIN_GUESSES = 10.0  # as a power of ten
REDACTED = "[secret]"
DICTIONARY_WORDS = 50_000
MIN_TEXTS = 10

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_CONTEXT = re.compile(
    r"""(?ai:pass(?:word|wd|phrase|code)?|pwd|secret|token|bearer|credentials?"""
    r"""|(?:api|access|private|secret|encryption|signing|master|auth)[_\x20-]?key)"""
    r"""["']?(?:\x20*[:=]+>?\x20*|\x20+(?ai:is|was)\x20+)["'`]?([^\s"'`]{6,})""")
_CONTEXT_HINTS = ("pass", "pwd", "secret", "token", "bearer", "credential", "key")

# Words that password lists begin with, most common first.
COMMON = """password admin welcome login letmein dragon monkey master shadow sunshine princess football baseball
iloveyou superman batman trustno michael jordan hunter ranger soccer hockey killer george charlie andrew michelle
jessica pepper daniel access joshua maggie starwars silver william dallas yankees hello amanda orange biteme freedom
computer thunder nicole ginger heather hammer summer corvette taylor austin merlin matthew golfer cheese martin
chelsea patrick richard diamond yellow bigdog secret asdfgh sparky cowboy user guest root test changeme default
example placeholder your here none null true false value string""".split()
# Rows of a US keyboard, for walks along them.
KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")

_BESIDE = {(a, b) for row in KEYBOARD for x, y in zip(row, row[1:]) for a, b in ((x, y), (y, x))}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                   r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:(?:19|20)\d\d|\d\d))?")
_LETTER = re.compile(r"[^\W\d_]")
_WORD = re.compile(r"[^\W\d_]{3,24}")
_COMMON_RANKS = {w: i + 1 for i, w in enumerate(COMMON)}
_LONGEST_WORD = 24
_DAYS = math.log10(365 * 120)


def _brute(c: str) -> float:
    """Guesses for one unknown character, by the alphabet it comes from."""
    return math.log10(10 if c.isdigit() else 26 if c.isalpha() else 33)


def guess_cost(value: str, words: Mapping[str, int], enough: float = math.inf) -> float:
    """Logarithm of the fewest guesses for ``value``; ``words`` maps lower-case words to ranks.

    A longer value never costs less than its beginning, so the search stops
    once every way on costs ``enough``.
    """
    low, n = value.lower(), len(value)
    cost = [0.0] + [math.inf] * n
    dates: dict[int, set[int]] = {}
    for m in (_DATE.match(value, i) for i in range(n) if value[i].isdigit()):
        if m:
            dates.setdefault(m.end(), set()).add(m.start())
    run = [0] * 5
    walk = turns = 0
    for i in range(1, n + 1):
        best = cost[i - 1] + _brute(value[i - 1])
        for j in range(max(0, i - _LONGEST_WORD), i - 2):
            if rank := words.get(low[j:i]):
                folded = 0.0 if value[j:i] == low[j:i] else 0.5
                best = min(best, cost[j] + math.log10(rank + 1) + folded)
        for j in dates.get(i, ()):
            best = min(best, cost[j] + _DAYS)
        for period in range(1, 5):
            same = i > period and value[i - 1] == value[i - 1 - period]
            run[period] = run[period] + 1 if same else 0
            if run[period] >= 2 * max(1, period - 1):
                start = i - run[period] - period
                unit = sum(map(_brute, value[start:start + period]))
                best = min(best, cost[start] + unit + math.log10(run[period] + period))
        if i > 1 and (low[i - 2], low[i - 1]) in _BESIDE:
            turned = walk and i > 2 and low[i - 3] == low[i - 1]
            walk, turns = walk + 1, turns + bool(turned)
            if walk >= 2:
                best = min(best, cost[i - walk - 1] + math.log10(36 * 2 ** (turns + 1) * (walk + 1)))
        else:
            walk = turns = 0
        cost[i] = best
        if best >= enough and i >= _LONGEST_WORD and min(cost[i - _LONGEST_WORD:i]) >= enough and not any(run) \
                and not walk:
            return best
    return cost[n]


def _candidates(text: str, low: str) -> list[tuple[str, int, int]]:
    """The values that stand where credentials do, with their places."""
    if not any(h in low for h in _CONTEXT_HINTS):
        return []
    found = [(m[1].rstrip(".,;:!?)]}>"), m.start(1)) for m in _CONTEXT.finditer(text)]
    return [(value, start, start + len(value)) for value, start in found if len(value) >= 6]


def _uses(text: str, values: set[str]) -> Counter:
    """How often each value stands in ``text``, other than inside longer runs of letters."""
    search, times = ahocorasick.Automaton(), Counter()
    for value in values:
        search.add_word(value, value)
    search.make_automaton()
    for last, value in search.iter(text):
        first = last + 1 - len(value)
        inside = (first and _LETTER.match(value[0]) and _LETTER.match(text[first - 1])
                  or last + 1 < len(text) and _LETTER.match(value[-1]) and _LETTER.match(text[last + 1]))
        times[value] += not inside
    return times


class _Words:
    """The ranks of words an attacker would try: those of the corpus, and those of one text but for the value's own."""

    def __init__(self, ranks: Mapping[str, int], words: Counter):
        self.ranks, self.words, self.own, self.rank = ranks, words, {}, len(words)

    def get(self, word: str) -> int | None:
        rank = self.ranks.get(word)
        if self.words.get(word, 0) > self.own.get(word, 0):
            return min(rank or self.rank, self.rank)
        return rank


def find_secrets(text: str, ranks: Mapping[str, int] = _COMMON_RANKS) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, then kind; offsets are code points.

    ``ranks`` orders the words that are tried first.  Time grows in proportion
    to the text, however many credentials it lists.
    """
    found = []
    low = text.lower()
    if any(h in low for h in _ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if guessed := _outside(_candidates(text, low), found):
        times = _uses(text, {value for value, _, _ in guessed})
        words, secret = _Words(ranks, Counter(_WORD.findall(low))), {}
        for value, start, end in guessed:
            if value not in secret:
                words.own = {w: n * times[value] for w, n in Counter(_WORD.findall(value.lower())).items()}
                secret[value] = guess_cost(value, words, MIN_GUESSES) >= MIN_GUESSES
            if secret[value]:
                found.append(("guess", start, end))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def _outside(candidates: list[tuple[str, int, int]], found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The candidates, in order, that no found span covers."""
    spans = sorted((start, end) for _, start, end in found)
    left, at, reach = [], 0, 0
    for value, start, end in candidates:
        while at < len(spans) and spans[at][0] <= start:
            reach = max(reach, spans[at][1])
            at += 1
        if end > reach:
            left.append((value, start, end))
    return left


def word_ranks(docs: DataFrame, text: str = "text", size: int = DICTIONARY_WORDS) -> dict[str, int]:
    """The common passwords, then the ``size`` words that most texts use outside of credentials, by rank.

    A word has three to 24 letters and ``MIN_TEXTS`` texts; ties go by the word.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for body in _texts(batch.column(0)):
                low = body.lower()
                values = {value for value, _, _ in _candidates(body, low)}
                words = Counter(_WORD.findall(low)) if values else set(_WORD.findall(low))
                for value, times in _uses(body, values).items() if values else ():
                    words.subtract({w: n * times for w, n in Counter(_WORD.findall(value.lower())).items()})
                seen.update(w for w, n in words.items() if n > 0) if values else seen.update(words)
            if len(seen) > 500_000:
                yield _counts(seen)
                seen = Counter()
        yield _counts(seen)

    counts = docs.select(tx.text_bytes(f"`{text}`")).mapInArrow(count, "word string, texts long")
    most = (counts.groupBy("word").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= MIN_TEXTS)
            .orderBy(F.desc("texts"), "word").limit(size).collect())
    return {r.word: i for i, r in enumerate(most, len(COMMON) + 1)} | _COMMON_RANKS


def _counts(seen: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                      ["word", "texts"])


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def _texts(column: pa.Array) -> list[str]:
    return column.cast(pa.string()).to_pylist()


def scan_secrets(docs: DataFrame, text: str = "text", ranks: Mapping[str, int] | None = None) -> DataFrame:
    """``docs`` without its text, with the secrets of each row.

    ``n_assign, n_access, n_hex, n_guess`` count the spans by kind, ``spans``
    lists all as ``kind:start:end`` (code points, end exclusive) and
    ``base_sha256`` is the digest of that list without guessed values.  A null
    or empty text has no spans.  ``ranks`` are the words tried first, by default
    the :func:`word_ranks` of ``docs``.  Repeated rows are judged alike.
    """
    ranks = word_ranks(docs, text) if ranks is None else ranks

    def measure(column: pa.Array) -> list:
        every = [find_secrets(t, ranks) for t in _texts(column)]
        counts = [[sum(s[0] == kind for s in spans) for spans in every] for kind in KINDS]
        base = [hashlib.sha256(_listed([s for s in spans if s[0] != "guess"]).encode()).hexdigest()
                for spans in every]
        return [*(pa.array(c, pa.int64()) for c in counts), pa.array(base, pa.string()),
                pa.array([_listed(spans) for spans in every], pa.string())]

    return tx.map_text(docs, text, "n_assign long, n_access long, n_hex long, n_guess long, "
                                   "base_sha256 string, spans string", measure)


def redact(text: str, ranks: Mapping[str, int] = _COMMON_RANKS) -> str:
    """``text`` with every secret replaced."""
    parts, at = [], 0
    for _, start, end in find_secrets(text, ranks):
        if start >= at:
            parts += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, text: str = "text", ranks: Mapping[str, int] | None = None) -> DataFrame:
    """``docs`` with every secret in its text replaced, as :func:`scan_secrets` finds them; null texts become empty."""
    ranks = word_ranks(docs, text) if ranks is None else ranks
    done = tx.map_text(docs.withColumn("__text", F.col(text)), "__text", f"{text} string",
                       lambda column: [pa.array([redact(t, ranks) for t in _texts(column)], pa.string())])
    return done.select(*docs.columns)


def document_secrets(spark, root: str) -> DataFrame:
    """The secrets of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return scan_secrets(docs).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")
