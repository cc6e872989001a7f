"""Grouping spelling variants: words one edit apart, each with the common word it probably stands for.

*Counting.*  Tasks count the words of their texts a few megabytes at a time, so
few rows leave them, however frequent a word is.

*Finding near words.*  Letters are hashed to a few symbols, which turns words
into short strings over a small alphabet.  Every word generates all strings one
edit away from its reduced form and joins the reduced vocabulary on them.  One
edit of the word is at most one edit of its reduced form, so no near word is
missed, and a small alphabet keeps the neighbourhoods small.  Different words
can share a reduced form, so every pair is verified on the original strings.

*Roots.*  A word's form is always several times as common as the word, so
forms never lead in a circle.  Pointer jumping follows all of them at once, in
rounds that grow with the logarithm of the longest way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import text as tx
from shelfwise.session import stored

SYMBOLS = "01234567"
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
COUNTS = "word string, n long"

_POLYNOMIAL = 0xEDB88320
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(_POLYNOMIAL), table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()


def crc32(raw: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of many byte ranges at once, each continuing the checksum ``before``."""
    crc, at, live = ~before.astype(np.uint32), start.copy(), np.flatnonzero(start < end)
    while len(live):
        state = crc[live]
        crc[live] = _CRC[(state ^ raw[at[live]]) & 0xFF] ^ (state >> np.uint32(8))
        at[live] += 1
        live = live[at[live] < end[live]]
    return ~crc


def letter_runs(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of the maximal runs of letters a-z and U+00C0 to U+00FF, in either case, of all rows."""
    lead = raw == 0xC3
    letter = _ASCII_LETTER[raw] | lead
    letter[1:] |= lead[:-1]
    cut = np.zeros(len(raw) + 1, bool)
    cut[offsets] = True
    before = np.append(False, letter[:-1])[:len(raw)]
    after = np.append(letter[1:], False)[:len(raw)]
    start = np.flatnonzero(letter & (~before | cut[:-1]))
    end = np.flatnonzero(letter & (~after | cut[1:])) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


def _slice_counts(names: list[bytes], column: pa.Array, damage: int) -> tuple[list[str], np.ndarray]:
    """The words of some rows and how often each occurs."""
    raw, offsets = tx.byte_view(column)
    start, end, row = letter_runs(raw, offsets)
    lower = np.where((raw >= 65) & (raw < 91), raw + 32, raw).astype(np.uint8)
    code = tx.SpanHash(lower)(start, end)
    words, first, same = np.unique(code, return_index=True, return_inverse=True)
    times = np.bincount(same, minlength=len(words)).astype(np.int64)
    held = [lower[a:b].tobytes().decode() for a, b in zip(start[first], end[first])]
    if not damage:
        return held, times
    # Every occurrence of a word in one row is changed alike, so each is looked at once.
    _, once, n = np.unique(row * len(words) + same, return_index=True, return_counts=True)
    mark = np.array([_crc_of(name) for name in names], np.uint32)
    crc = crc32(lower, start[once], end[once], mark[row[once]])
    hit = np.flatnonzero(crc % np.uint32(damage) == 0)
    changed = []
    for of, h in zip(same[once[hit]], crc[hit].tolist()):
        gone = h % len(held[of])
        changed.append(held[of][:gone] + held[of][gone + 1:])
    np.subtract.at(times, same[once[hit]], n[hit])
    return held + changed, np.concatenate([times, n[hit]])


def _crc_of(name: bytes) -> int:
    data = np.frombuffer(name, np.uint8)
    return int(crc32(data, np.zeros(1, np.int64), np.array([len(data)]), np.zeros(1, np.uint32))[0])


def word_counts(docs: DataFrame, key: str, text: str = "text", damage: int = 0) -> DataFrame:
    """``word, n`` of all texts; only A-Z are lower-cased, and a null text has no words.

    With ``damage``, one word in so many loses a letter, chosen by the checksum
    of the row's key and the word: known misspellings to measure the grouping by.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch, "body"):
                names = [b"%s:" % (k or "").encode() for k in part.column(0).to_pylist()] if damage else []
                words, n = _slice_counts(names, part.column(1), damage)
                some = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in some], pa.string()), pa.array(n[some])],
                                                 ["word", "n"])

    sent = docs.select(F.col(f"`{key}`").cast("string").alias("key"), tx.text_bytes(f"`{text}`").alias("body"))
    return sent.mapInArrow(count, COUNTS).groupBy("word").agg(F.sum("n").alias("n"))


def neighbourhood(reduced: str) -> set[str]:
    """The string itself and all strings over the reduced alphabet that are one edit away."""
    near = {reduced}
    for i in range(len(reduced) + 1):
        head, tail = reduced[:i], reduced[i:]
        near.add(head + tail[1:])
        for s in SYMBOLS:
            near.add(head + s + tail)
            if tail:
                near.add(head + s + tail[1:])
    return near


_REDUCE = str.maketrans({c: SYMBOLS[ord(c) % len(SYMBOLS)] for c in LETTERS})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` of all pairs of words one inserted, deleted or replaced letter apart, in both orders."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = [w.translate(_REDUCE) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forms, pa.string())], ["near", "near_n", "form"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                forms = [neighbourhood(w.translate(_REDUCE)) for w in part.column(0).to_pylist()]
                of = np.repeat(np.arange(len(forms)), [len(f) for f in forms])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(of)), part.column(1).take(pa.array(of)),
                     pa.array([x for f in forms for x in f], pa.string())], ["word", "n", "around"])

    held = vocabulary.select("word", "n")
    forms = held.mapInArrow(reduce, "near string, near_n long, form string")
    around = held.mapInArrow(spread, "word string, n long, around string")
    # Spark takes the neighbourhoods for as small as the vocabulary and would send over a hundred rows a word to every task.
    return (around.hint("merge").join(forms, F.col("around") == F.col("form"))
            .where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
            .select("word", "n", "near", "near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``word, form``: the last word that its forms lead to."""
    ways = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = ways.select(F.col("word").alias("stop"), F.col("root").alias("next"))
        ways = stored(ways.join(onward, F.col("root") == F.col("stop"), "left")
                      .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                      "roots")
        if ways.where("moved").isEmpty():
            return ways.select("word", "root")


def spelling_variants(counts: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word with enough letters and occurrences.

    ``counts`` has one row a word: ``word`` (lower-case letters) and ``n``.  The
    form is the most frequent near word if it is at least ``ratio`` times as
    frequent as the word; ties go to the smaller word.  The root is the word
    that forms lead to in the end, or the word itself.
    """
    words = stored(counts.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)).select("word", "n"),
                   "vocabulary")
    best = (near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                                  F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
            .select(F.col("word").alias("of"), "n_near", F.col("best.near").alias("form"),
                    (-F.col("best.col1")).alias("form_n")))
    enough = F.col("form_n") >= ratio * F.col("n")
    judged = stored(words.join(best, F.col("word") == F.col("of"), "left")
                    .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                            F.when(enough, F.col("form")).alias("form"), F.when(enough, F.col("form_n")).alias("form_n")),
                    "variants")
    roots = _roots(judged.where(F.col("form").isNotNull())).withColumnRenamed("word", "of")
    return (judged.join(roots, F.col("word") == F.col("of"), "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_spellings(spark, root: str) -> DataFrame:
    """The spelling variants among the words of all documents, one in 199 of which lost a letter."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return spelling_variants(word_counts(docs, "doc_id", damage=199))
